"""Configuration expressions: hand-worked cases, and contradictions against trying every configuration."""

from __future__ import annotations

import itertools
import random

import pytest

from bomflow import jobs

CAR = {"ENG": "E42", "MKT": "EU", "TRIM": "BASE"}
BANNER = "=== CONFIGURATION ==="


# Made-up texts of both kinds with the status for CAR and the source of a contradiction.
NODES = [
    (None, None, "in", None),
    ("", f" {BANNER} ", "in", None),
    (f"{BANNER}(ENG=E42)", f"{BANNER}(MKT=US)", "out", None),
    (f"{BANNER}(ENG=E42){BANNER}(SEAT=LX)", None, "open", None),
    (f"{BANNER}(SEAT=LX)", f"{BANNER}(ENG=E55)", "out", None),
    (f"{BANNER}(ENG=E42", f"{BANNER}(MKT=EU)", "open", None),
    ("=== configuration ===(ENG=E42)", None, "in", None),
    (f"{BANNER}(ENG=E42 AND ENG=E55)", None, "out", "inherited"),
    (None, f"{BANNER}ENG=E42{BANNER}NOT ENG=E42", "out", "local"),
    (f"{BANNER}(ENG=E42)", f"{BANNER}(ENG=E55 OR ENG=E10)", "out", "both"),
]


def test_no_vehicle_contains_an_unbuildable_node(spark, sf0001):
    status = jobs.bom_for_configuration(spark, sf0001)
    assert status.count() == jobs.extract_nodes(spark, sf0001).count()
    dead = jobs.unbuildable_occurrences(spark, sf0001)
    assert status.join(dead, "physical_instance_path").filter("status = 'in'").count() == 0
