"""Builders of small extract tables for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bomflow.schemas import EXTRACT_COLUMNS, EXTRACT_SCHEMA


def extract_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """An extract DataFrame from dicts; unspecified columns are ''."""
    full = [tuple(r.get(c, "") for c in EXTRACT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, EXTRACT_SCHEMA)


def seg(letter: str) -> str:
    """A segment: the part id made of ten copies of ``letter``, instance 1."""
    return letter * 10 + ".1"


def path(spec: str) -> str:
    """'A/B/C' -> 'AAAAAAAAAA.1/BBBBBBBBBB.1/CCCCCCCCCC.1'."""
    return "/".join(seg(x) for x in spec.split("/"))
