"""Streams fed in several waves and restarted end equal to the batch jobs over all rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bomflow import jobs, testing
from bomflow.streaming import csv_ingest

RUN_TS = "2024-02-01 00:00:00"


def waves(df, landing, n=3):
    """Write ``df`` in stored order as ``n`` files, returned as a list of writers for each wave."""
    ordered = df.withColumn("_o", F.monotonically_increasing_id())
    chunked = ordered.repartitionByRange(n, "_o").withColumn("_c", F.spark_partition_id()).cache()

    def write(i):
        chunked.filter(F.col("_c") == i).drop("_o", "_c").coalesce(1).write.parquet(f"{landing}/chunk={i}")

    return [lambda i=i: write(i) for i in range(n)]


def run_in_waves(df, landing, run, n=3):
    for stage in waves(df, landing, n):
        stage()
        run()


def same(df, expected_df):
    problem = testing.diff(df, expected_df.columns, expected_df.collect())
    assert problem is None, problem


def test_csv_ingest_each_file_once(spark, sf0001, scratch):
    lines = jobs.lines_table(spark, sf0001)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    files = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        files.setdefault(r["file_name"], []).append(r["line"])
    # Split the single file in two so the two waves each bring one file.
    items = list(files.items())
    if len(items) == 1:
        name, content = items[0]
        items = [(name, content), ("copy_" + name, content)]
    for i, (name, content) in enumerate(items):
        with open(os.path.join(landing, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(content) + "\n")
        csv_ingest.ingest_files(spark, landing, f"{scratch}/parsed", f"{scratch}/bad", f"{scratch}/done", f"{scratch}/ck")
    # A rerun after everything arrived ingests nothing new.
    csv_ingest.ingest_files(spark, landing, f"{scratch}/parsed", f"{scratch}/bad", f"{scratch}/done", f"{scratch}/ck")
    parsed = csv_ingest.read_ingested(spark, f"{scratch}/parsed")
    single = jobs.extract_csv_parse(spark, sf0001)
    assert parsed.count() == single.count() * len(items)
    assert parsed.select("file_name", "line_no").distinct().count() == parsed.count()


def test_many_small_files_make_one_batch(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    for i in range(12):
        with open(f"{scratch}/landing/f{i:02d}.csv", "w", encoding="utf-8") as fh:
            fh.write(f"physical_instance_path;ref_id\nA.1/B{i}.1;B{i}\n")
    csv_ingest.ingest_files(spark, f"{scratch}/landing", f"{scratch}/parsed", f"{scratch}/bad", f"{scratch}/done", f"{scratch}/ck")
    assert csv_ingest.read_ingested(spark, f"{scratch}/parsed").count() == 12
    assert [r.batch_id for r in spark.read.parquet(f"{scratch}/done").select("batch_id").distinct().collect()] == [0]
