"""Search-index documents.

With a connector on the classpath, documents go to the index through the
DataFrameWriter (``fmt`` and ``options``).  Without one, the documents are
written as bulk-API NDJSON files: each record is an action line immediately
followed by its document line, emitted as one string so the two always stay
adjacent.  Documents carry no id, and null values are absent fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BULK = "bulk-ndjson"
ACTION = '{"index":{}}'
# Timestamps are written as UTC instants, whatever the session time zone.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'", "timeZone": "UTC"}


def bulk_lines(df: DataFrame) -> DataFrame:
    """(action, document) per row: the index action without id and the row as one line of JSON."""
    doc = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), JSON_OPTIONS)
    return df.select(F.lit(ACTION).alias("action"), doc.alias("document"))


def _write(df: DataFrame, target: str, mode: str, fmt: str, options: dict[str, str] | None) -> None:
    if fmt == BULK:
        lines = bulk_lines(df)
        lines.select(F.concat_ws("\n", "action", "document").alias("value")).write.mode(mode).text(target)
    else:
        df.write.format(fmt).options(**(options or {})).mode(mode).save(target)


def index_replace(df: DataFrame, target: str, fmt: str = BULK, options: dict[str, str] | None = None) -> None:
    """Replace the index contents with one document per row."""
    _write(df, target, "overwrite", fmt, options)


def index_append(df: DataFrame, target: str, fmt: str = BULK, options: dict[str, str] | None = None) -> None:
    """Add one document per row, without document ids, so every call adds a full set."""
    _write(df, target, "append", fmt, options)


def read_bulk(spark: SparkSession, target: str) -> DataFrame:
    """(action, document) pairs of a bulk NDJSON index folder; every line but the actions is a document."""
    lines = spark.read.text(target).filter(F.col("value") != ACTION)
    return lines.select(F.lit(ACTION).alias("action"), F.col("value").alias("document"))


def read_documents(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The documents of a bulk NDJSON index parsed with ``schema``; absent fields read as null."""
    return read_bulk(spark, target).select(
        F.from_json("document", schema, JSON_OPTIONS).alias("d")
    ).select("d.*")
