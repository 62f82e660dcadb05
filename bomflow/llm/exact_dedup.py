"""Exact deduplication by a tree-merge of digest runs.

Every document belongs to one of many runs. A run holds each digest once, with the identifier that
stays and the number of its copies. In each round groups of runs are merged, so that a digest
which fills a third of the table reaches the last round as one row per remaining run. The rounds
are grouped aggregations, spread over the cluster by (run, digest); no task holds a whole run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomflow.session import fresh_work_dir

# 4096 first runs, merged 16 at a time: 4096 -> 256 -> 16 -> 1.
FAN_IN = 16
ROUNDS = 3

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised_text(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; null becomes ''."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())


def text_digests(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(id, run, digest, size, check) of every document: SHA-256, byte length and a second hash of its normalised text."""
    body = normalised_text(F.col(text))
    runs = FAN_IN**ROUNDS
    return docs.select(F.col(doc_id).alias("id"), body.alias("body")).select(
        "id",
        F.pmod(F.xxhash64("id"), F.lit(runs)).alias("run"),
        F.sha2("body", 256).alias("digest"),
        F.octet_length("body").alias("size"),
        F.xxhash64("body").alias("check"),
    )


def merge_runs(digests: DataFrame, keep: str = "min") -> DataFrame:
    """Merge the runs of ``text_digests`` into one row per text: its digest, keep_id and group_size.

    Texts count as equal only if digest, byte length and second hash all agree.
    """
    best = F.min if keep == "min" else F.max
    text = ["digest", "size", "check"]
    merged = digests.groupBy("run", *text).agg(best("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    for _ in range(ROUNDS):
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / FAN_IN))
            .groupBy("run", *text)
            .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
    return merged.drop("run")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "min") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Of the rows with the same text (A-Z in either case; null equals '') the one with the smallest
    ``doc_id`` stays, or the largest with ``keep="max"``. Rows that repeat an id stay or go
    together, and a null id never stays unless all ids of the text are null. Other columns of
    ``docs`` are not used, whatever their names. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = fresh_work_dir(spark, "text-digests")
    text_digests(docs, doc_id, text).write.parquet(folder)
    digests = spark.read.parquet(folder)
    merged = merge_runs(digests, keep)
    return digests.join(merged, ["digest", "size", "check"]).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
