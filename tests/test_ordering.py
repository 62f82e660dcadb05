"""Gap-free row index and pairing by position."""

from __future__ import annotations

from pyspark.sql import functions as F

from bomflow.operators.relational import add_row_index, join_by_position


def test_row_index_is_gap_free_and_sorted(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5003).cast("string").alias("k")).distinct()
    keys = sorted(r[0] for r in df.collect())
    got = sorted((r["row_index"], r["k"]) for r in add_row_index(df.repartition(5), ["k"]).collect())
    assert [i for i, _ in got] == list(range(len(keys)))
    assert [k for _, k in got] == keys


def test_pairing_truncates_longer_side(spark):
    left = spark.createDataFrame([(c,) for c in "dbca"], "l string")
    right = spark.createDataFrame([(c,) for c in "zy"], "r string")
    got = sorted((r["position"], r["l"], r["r"]) for r in join_by_position(left, right, ["l"], ["r"]).collect())
    assert got == [(0, "a", "y"), (1, "b", "z")]
