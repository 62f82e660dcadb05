"""Streams of extract rows: latest time per scope, exact-row dedup and daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bomflow.functions.times import extraction_time
from bomflow.schemas import EXTRACT_COLUMNS, SCOPE_COLUMNS, TS_TEXT
from bomflow.streaming.common import run_available, use_rocksdb_state


def latest_per_scope(rows: DataFrame, result_path: str, checkpoint: str) -> StreamingQuery:
    """Keep ``result_path`` equal to the greatest parsed extraction time per scope seen so far.

    A streaming ``max`` per scope: late rows are applied and can never lower a
    result.  The state has one row per scope, so each micro-batch rewrites the
    whole (small) result table; a replayed batch rewrites the same table.
    """
    agg = rows.select(*SCOPE_COLUMNS, extraction_time(TS_TEXT).alias("t")).groupBy(*SCOPE_COLUMNS).agg(
        F.max("t").alias("timestampExtraction")
    )
    renamed = agg.select(
        F.col("filter_name").alias("filterName"), F.col("family_name").alias("familyName"),
        F.col("body_name").alias("bodyName"), "timestampExtraction",
    )

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    return run_available(renamed.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write))


def distinct_rows(rows: DataFrame, output_path: str, checkpoint: str) -> StreamingQuery:
    """Emit each distinct extract row once, however late its copies arrive.

    Rows are equal when all 24 columns are, null equal to null. The checkpointed state
    store (RocksDB) keeps only a SHA-256 of each row seen, and the file sink commits
    each batch exactly once.
    """
    use_rocksdb_state(rows.sparkSession)
    # JSON leaves null fields out, so null and '' differ in the digest.
    digest = F.sha2(F.to_json(F.struct(*EXTRACT_COLUMNS)), 256)
    deduped = rows.select(*EXTRACT_COLUMNS, digest.alias("_digest")).dropDuplicates(["_digest"]).drop("_digest")
    writer = deduped.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", output_path)
    return run_available(writer)


def daily_counts(rows: DataFrame, result_path: str, checkpoint: str) -> StreamingQuery:
    """Rows and distinct extraction runs per UTC day of extraction time, late rows included.

    The state holds one count per (day, scope, time), i.e. per extraction run;
    each micro-batch folds it into the per-day result and rewrites it.
    """
    timed = rows.select(*SCOPE_COLUMNS, extraction_time(TS_TEXT).alias("t")).filter(F.col("t").isNotNull())
    per_run = timed.groupBy(F.window("t", "1 day").alias("w"), *SCOPE_COLUMNS, "t").agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, _batch_id: int) -> None:
        per_day = batch.groupBy("w").agg(
            F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_extractions")
        )
        per_day.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_rows", "n_extractions"
        ).write.mode("overwrite").parquet(result_path)

    return run_available(per_run.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write))
