"""A root id on almost every path fills one join partition; adaptive execution splits it."""

from __future__ import annotations

from pyspark.sql import functions as F

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_root_is_split(spark):
    from bomflow.operators.hierarchy import resolve_parent_paths

    paths = spark.range(0, 40_000, numPartitions=8).select(
        F.lit(True).alias("_has_parent"),
        F.concat(F.lit("AA00000001.1/BB"), F.lpad(F.col("id").cast("string"), 8, "0"), F.lit(".1")).alias("_parent"),
    )
    lookup = spark.createDataFrame([("AA00000001", "7B")], "ref_id string, ref_e_gfe string")
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    try:
        for k, v in SETTINGS.items():
            spark.conf.set(k, v)
        resolved = resolve_parent_paths(paths, lookup, on_missing="skip")
        rows = resolved.collect()
        plan = resolved._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(rows) == 40_000
    assert {(r.value, r.distance, r.status) for r in rows} == {("7B", 2, "found")}
    assert "skew=true" in plan
