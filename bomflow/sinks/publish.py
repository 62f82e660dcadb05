"""Publishing a result to every sink of a run, resumable after a stop between sinks.

Every sink is idempotent for a given run time: the snapshot and the index are
replaced, the history append is skipped when the run is already there, and the
catalog tables are created only if absent and then refreshed.  Re-running a
stopped publish therefore leaves every sink as after one clean run.  The result
is persisted once (memory and disk) so the sinks do not recompute it; a lost
executor's blocks are recomputed from lineage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomflow.schemas import PARTS_SCHEMA, PERIMETER_SCHEMA
from bomflow.session import path_exists, write_marker
from bomflow.sinks.catalog import register_table
from bomflow.sinks.files import append_history_once, write_single_file, write_snapshot
from bomflow.sinks.index import BULK, index_replace
from bomflow.functions.times import run_timestamp, run_timestamp_str

PARTS_SINKS = ("snapshot", "history", "parts_table", "history_table", "index", "audit")
PERIMETER_SINKS = ("snapshot", "table", "index")


@dataclass
class PartsTargets:
    """Destinations of the parts job; all are run parameters."""

    snapshot: str
    history: str
    parts_table: str
    history_table: str
    index: str
    audit: str
    index_format: str = BULK
    index_options: dict[str, str] | None = None
    progress: str | None = None


@dataclass
class PerimeterTargets:
    """Destinations of the perimeter job; all are run parameters."""

    snapshot: str
    table: str
    index: str
    index_format: str = BULK
    index_options: dict[str, str] | None = None


def _run_key(run_ts: dt.datetime | str) -> str:
    return run_timestamp_str(run_ts).replace(" ", "T").replace(":", "")


def run_progress(targets: PartsTargets, run_ts: dt.datetime | str) -> str | None:
    """The folder that says how far the run got; None when ``targets`` keeps no progress."""
    return f"{targets.progress.rstrip('/')}/{_run_key(run_ts)}" if targets.progress else None


def publish_parts(
    spark: SparkSession,
    parts: DataFrame,
    targets: PartsTargets,
    run_ts: dt.datetime | str,
    audit: DataFrame | None = None,
    stop_after: str | None = None,
) -> dict[str, bool]:
    """Write the parts table to snapshot, history, both catalog tables, the index and the audit, in that order.

    ``stop_after`` ends the run after the named sink, as an interrupted run would.
    Returns, per sink, whether it was written in this call.
    """
    done: dict[str, bool] = {}
    progress = run_progress(targets, run_ts)
    cached = parts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        steps = [
            ("snapshot", lambda: write_snapshot(cached, targets.snapshot)),
            ("history", lambda: append_history_once(spark, cached, targets.history, run_ts)),
            ("parts_table", lambda: register_table(spark, targets.parts_table, PARTS_SCHEMA, targets.snapshot)),
            ("history_table", lambda: register_table(spark, targets.history_table, PARTS_SCHEMA, targets.history)),
            ("index", lambda: index_replace(cached, targets.index, targets.index_format, targets.index_options)),
            ("audit", lambda: audit.write.mode("overwrite").orc(targets.audit) if audit is not None else None),
        ]
        for name, step in steps:
            result = step()
            done[name] = result is not False
            if progress:
                write_marker(spark, f"{progress}/{name}", run_timestamp_str(run_ts))
            if stop_after == name:
                break
    finally:
        cached.unpersist()
    return done


def holds_perimeter(spark: SparkSession, path: str, run_ts: dt.datetime | str) -> bool:
    """Whether the snapshot at ``path`` was written to its end by the run of ``run_ts``; an empty one does not count."""
    if not path_exists(spark, f"{path.rstrip('/')}/_SUCCESS"):
        return False
    stamped = F.col("processingTime").eqNullSafe(run_timestamp(run_ts))
    return bool(spark.read.schema(PERIMETER_SCHEMA).orc(path).agg(F.min(stamped)).first()[0])


def publish_perimeter(
    spark: SparkSession,
    perimeter: DataFrame,
    targets: PerimeterTargets,
    run_ts: dt.datetime | str,
    stop_after: str | None = None,
) -> None:
    """Write the perimeter as one ORC file, register its table and replace the index, in that order.

    A snapshot that an earlier attempt of the same run finished is kept, and the extract is not read
    again. The table and the index are always brought in line with it. ``stop_after`` ends the run
    after the named sink, as an interrupted run would.
    """
    if not holds_perimeter(spark, targets.snapshot, run_ts):
        write_single_file(perimeter, targets.snapshot)
    if stop_after == "snapshot":
        return
    register_table(spark, targets.table, PERIMETER_SCHEMA, targets.snapshot)
    if stop_after == "table":
        return
    index_replace(spark.table(targets.table), targets.index, targets.index_format, targets.index_options)
