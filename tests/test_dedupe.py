"""The per-key dedupe: the least row by an ordered column list, and a plan that limits before the shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from bomflow import testing
from bomflow.operators.relational import first_by_order


def _sort_key(row, names):
    # Ascending with nulls first, the order the dedupe promises.
    return tuple((row[n] is not None, row[n] if row[n] is not None else "") for n in names)


def test_least_row_per_key_matches_plain_python(spark):
    rows = [
        ("a", "2", "x", "p"), ("a", "10", "x", "q"), ("a", None, "z", "r"), ("a", None, "y", "s"),
        ("b", "1", None, "t"), ("b", "1", "", "u"), ("b", "1", None, "t"),
        (None, "5", "w", "v"), (None, "4", "w", "v"),
        ("c", "é", "1", "k"), ("c", "e", "1", "k"), ("c", "Z", "1", "k"),
    ]
    df = spark.createDataFrame(rows, "key string, o1 string, o2 string, rest string")
    got = first_by_order(df, ["key"], ["o1", "o2"])
    expected = {}
    for r in (dict(zip(df.columns, t)) for t in rows):
        best = expected.get(r["key"])
        if best is None or _sort_key(r, ["o1", "o2", "rest"]) < _sort_key(best, ["o1", "o2", "rest"]):
            expected[r["key"]] = r
    want = [tuple(r[c] for c in df.columns) for r in expected.values()]
    assert testing.diff(got, df.columns, want) is None


def test_hot_key_is_limited_before_the_exchange(spark):
    # One key holds a third of the rows.
    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("key"),
        (F.col("id") * 7 % 1000).cast("string").alias("o1"),
    )
    out = first_by_order(df, ["key"], ["o1"])
    out.count()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    hot = out.filter(F.col("key") == "hot").collect()
    assert [r.o1 for r in hot] == [min(str(i * 7 % 1000) for i in range(0, 30000, 3))]
    assert out.count() == 20001
