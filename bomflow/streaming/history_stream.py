"""Stream of parts-history batches: keep the latest published row per part."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bomflow.operators.history import history_latest
from bomflow.schemas import PARTS_COLUMNS, PARTS_SCHEMA
from bomflow.sinks.keyed import KeyedTable
from bomflow.streaming.common import run_available


def latest_table(spark: SparkSession, path: str, n_buckets: int = 64) -> KeyedTable:
    return KeyedTable(spark, path, "id", PARTS_SCHEMA, n_buckets)


def merge_latest(table: KeyedTable, batch: DataFrame) -> None:
    """Upsert each id's row from ``batch`` unless the table holds a row of a later (or the same) run.

    The batch is reduced to one row per id, the current rows of those ids are
    read from their buckets only, and the later of the two wins.  Applying the
    same batch again changes nothing.
    """
    incoming = history_latest(batch.select(*PARTS_COLUMNS))
    current = table.read_for(incoming)
    winners = history_latest(current.unionByName(incoming))
    table.upsert(winners)


def latest_per_part(history_rows: DataFrame, table_path: str, checkpoint: str, n_buckets: int = 64) -> StreamingQuery:
    """Keep the table at ``table_path`` equal to the latest row per id of the history seen so far.

    Stateless stream: the state is the keyed table itself, so a late or repeated
    batch is compared with what is stored and never replaces a later run.
    """
    spark = history_rows.sparkSession
    table = latest_table(spark, table_path, n_buckets)

    def write(batch: DataFrame, _batch_id: int) -> None:
        merge_latest(table, batch)

    return run_available(history_rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    return latest_table(spark, table_path).read().select(*PARTS_COLUMNS).filter(F.col("id").isNotNull())
