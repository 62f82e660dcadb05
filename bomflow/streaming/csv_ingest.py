"""Ingest delimited extract files as they arrive, each file exactly once.

Each arriving file is read whole (one row per file, via the streaming text
source), so its header is at hand without a join.  A micro-batch parses its
files, appends the rows to the parsed table and the bad lines to the
quarantine, then records the files as ingested.  The file source's checkpoint
skips files already seen after a restart, and the ingested-files table makes a
replayed batch skip the files it already appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bomflow.session import path_exists
from bomflow.sources.delimited import decoded_path, parse_extract_lines, quarantined_lines
from bomflow.streaming.common import run_available

INGESTED_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("batch_id", T.LongType())])


def file_lines(files: DataFrame, name_col: str = "file_name") -> DataFrame:
    """(file_name, line_no, line) from rows holding one whole file each (``value``)."""
    split = files.select(F.col(name_col).alias("file_name"), F.split("value", "\n", -1).alias("lines"))
    exploded = split.select("file_name", F.size("lines").alias("n"), F.posexplode("lines").alias("pos", "line"))
    return exploded.filter(~((F.col("pos") == F.col("n") - 1) & (F.col("line") == ""))).select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def ingest_files(
    spark: SparkSession,
    landing: str,
    parsed_path: str,
    quarantine_path: str,
    ingested_path: str,
    checkpoint: str,
    max_bytes_per_trigger: int = 1 << 30,
    name_col: str | None = None,
    sep: str = ";",
) -> StreamingQuery:
    """Parse every file arriving under ``landing`` into the parsed table and the quarantine.

    ``name_col`` names a column that carries the file name (for example a
    partition column of the landing layout); by default the file's base name is used.
    A micro-batch takes files up to ``max_bytes_per_trigger`` together, but at least one: its fixed
    cost is paid per amount of data, not per file, so many small files do not add up to many batches.
    """
    files = (
        spark.readStream.format("text").option("wholetext", "true")
        .option("maxBytesPerTrigger", str(max_bytes_per_trigger)).load(landing)
    )
    if name_col is None:
        # Files are told apart by their whole path; the tables get the base name.
        files = files.withColumn("file_name", decoded_path(F.input_file_name()))
        name_col = "file_name"
        base = F.element_at(F.split("file_name", "/"), -1)
    else:
        base = F.col("file_name")

    def write(batch: DataFrame, batch_id: int) -> None:
        # Each batch writes its own folders with overwrite, so a replayed batch replaces its earlier output.
        lines = file_lines(batch, name_col)
        if path_exists(spark, ingested_path):
            done = spark.read.schema(INGESTED_SCHEMA).parquet(ingested_path).select("file_name", "batch_id")
            lines = lines.join(done.filter(F.col("batch_id") != batch_id).select("file_name"), "file_name", "left_anti")
        lines = lines.persist()
        try:
            parse_extract_lines(lines, sep).withColumn("file_name", base).write.mode("overwrite").parquet(f"{parsed_path}/batch_id={batch_id}")
            quarantined_lines(lines, sep).withColumn("file_name", base).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
            lines.select("file_name").distinct().withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode(
                "overwrite"
            ).parquet(f"{ingested_path}/_b={batch_id}")
        finally:
            lines.unpersist()

    return run_available(files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The parsed table (or the quarantine) accumulated by ``ingest_files``, without its batch column."""
    return spark.read.parquet(path).drop("batch_id")
