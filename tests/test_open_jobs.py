"""Jobs without a fixed result, checked against plain-Python versions of their own rules."""

from __future__ import annotations

import math
import os
import re
import statistics
import unicodedata

from bomflow import jobs
from bomflow.operators import extraction, text_analysis

from tests.helpers import extract_rows


def py_key(text):
    if text is None:
        return None
    plain = "".join(ch for ch in unicodedata.normalize("NFD", text) if not unicodedata.combining(ch))
    plain = plain.upper().replace("Œ", "O").replace("Æ", "A")
    words = [w for w in re.split(r"[^A-Z0-9]+", plain) if w]
    return " ".join(sorted(set(words)))


def test_designation_clusters_match_python(spark, data_dir):
    extract = jobs.extract_table(spark, os.path.join(data_dir, "sf0.01"))
    members = {}
    for r in extract.select("ref_id", "ref_e_description_uk", "ref_e_name").collect():
        if r[0] is None:
            continue
        key = (py_key(r[1]), py_key(r[2]))
        if not key[0] and not key[1]:
            continue
        members.setdefault(key, set()).add(r[0])
    want = {(k, i) for k, ids in members.items() if len(ids) >= 2 for i in ids}
    got = {((r["en_key"] or None, r["fr_key"] or None), r["ref_id"]) for r in text_analysis.designation_clusters(extract).collect()}
    norm = {((a or None, b or None), i) for (a, b), i in want}
    assert got == norm
    assert norm


def test_designation_key_folds_accents_and_order(spark):
    # Made-up designations for the test: composed and decomposed accents, case and word order.
    df = spark.createDataFrame([("Écrou  gauche",), ("GAUCHE ECROU",), ("écrou gauche",), ("bride",)], "t string")
    keys = [r[0] for r in df.select(text_analysis.designation_key(df["t"])).collect()]
    assert keys[:3] == ["ECROU GAUCHE"] * 3 and keys[3] == "BRIDE"


TERM = re.compile(r"(?i)(AND|OR|NOT)?\s*\(*\s*([A-Za-z0-9_]+)\s*(<=|>=|!=|<>|=|<|>)\s*([A-Za-z0-9_.+\-]+)")
BANNER = re.compile(r"(?i)===\s*configuration\s*===")


def test_config_terms_match_python(spark, sf0001):
    nodes = jobs.nodes_of(spark, sf0001)
    want = set()
    for r in nodes.select("physical_instance_path", "refinst_e_inheritedconfig", "refinst_e_localconfig").collect():
        for source, text in (("inherited", r[1]), ("local", r[2])):
            if text is None:
                continue
            for g, expr in enumerate(BANNER.split(text)):
                if not expr.strip(" "):
                    continue
                for i, m in enumerate(TERM.finditer(expr), start=1):
                    conn = m.group(1).upper() if m.group(1) else None
                    want.add((r[0], source, g, i, m.group(2), m.group(4), m.group(3), conn))
    got = {tuple(x) for x in text_analysis.config_expression_terms(nodes).collect()}
    assert got == want
    assert want


def test_volume_anomalies_match_python(spark):
    # Made-up extraction runs for the test: a steady scope with one broken run and one scope with two runs.
    rows = []
    sizes = {"010123_000000": 100, "020123_000000": 104, "030123_000000": 98, "040123_000000": 3, "050123_000000": 101}
    for ts, n in sizes.items():
        rows += [{"filter_name": "F", "family_name": "A", "body_name": "B", "timestamp_extraction": ts,
                  "physical_instance_path": f"p{i}"} for i in range(n)]
    rows += [{"filter_name": "G", "timestamp_extraction": ts, "physical_instance_path": "q"} for ts in ("010123_000000", "020123_000000")]
    out = {(r["filter_name"], r["extraction_ts"].day): r for r in extraction.extraction_volume_anomalies(extract_rows(spark, rows)).collect()}
    logs = [math.log1p(n) for n in sizes.values()]
    med = statistics.median(logs)
    mad = statistics.median(abs(x - med) for x in logs)
    scale = max(mad * 1.4826, 0.05)
    for day, (ts, n) in enumerate(sizes.items(), start=1):
        z = (math.log1p(n) - med) / scale
        r = out[("F", day)]
        assert r["n_rows"] == n and abs(r["robust_z"] - round(z, 3)) < 1e-6
        assert r["is_anomaly"] == (abs(z) > 3.5)
    assert [k for k, r in out.items() if r["is_anomaly"]] == [("F", 4)]
    assert not out[("G", 1)]["is_anomaly"]


def test_config_terms_by_hand(spark):
    # Made-up expressions with the answers worked out by hand.
    text = "=== CONFIGURATION === ORIGIN=FR AND NOT É='x y' or K IN (A,B) ??"
    df = spark.createDataFrame([("p", text, None)], "physical_instance_path string, refinst_e_inheritedconfig string, refinst_e_localconfig string")
    rows = text_analysis.config_expression_terms(df).orderBy("term_index").collect()
    assert [(r.connective, r.key, r.operator, r.value) for r in rows] == [
        (None, "ORIGIN", "=", "FR"),
        ("AND NOT", "É", "=", "'x y'"),
        ("OR", "K", "IN", "(A,B)"),
        (None, None, None, "??"),
    ]


def test_clusters_with_a_missing_language(spark):
    # Made-up parts: two ids share a French name and have no English one.
    rows = [("A1", None, "vis longue"), ("B2", None, "Vis  Longue"), ("C3", "nut", None), ("D4", None, None)]
    df = spark.createDataFrame(rows, "ref_id string, ref_e_description_uk string, ref_e_name string")
    found = text_analysis.designation_clusters(df).collect()
    assert sorted((r.cluster_id, r.ref_id, r.en_key, r.fr_key, r.n_ids) for r in found) == [("A1", "A1", "", "LONGUE VIS", 2), ("A1", "B2", "", "LONGUE VIS", 2)]
