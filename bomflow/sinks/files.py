"""ORC snapshots and the append-only history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomflow.functions.times import history_time, run_timestamp, run_timestamp_str
from bomflow.session import path_exists


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the ORC folder at ``path`` with ``df``, written in parallel."""
    df.write.mode("overwrite").orc(path)


def write_single_file(df: DataFrame, path: str) -> None:
    """Replace a small result with a single ORC file.

    Only for results bounded by a small key domain (one row per scope): the
    aggregation before it stays parallel and just the final write is one task.
    """
    write_snapshot(df.repartition(1), path)


def _staging(path: str, run_ts: dt.datetime | str) -> str:
    return f"{path.rstrip('/')}_batches/{run_timestamp_str(run_ts).replace(' ', 'T').replace(':', '')}"


def history_has_run(spark: SparkSession, path: str, run_ts: dt.datetime | str) -> bool:
    """Whether the history at ``path`` holds rows stamped ``run_ts`` (read as a timestamp)."""
    if not path_exists(spark, path):
        return False
    history = spark.read.orc(path).select("processingDate")
    return not history.filter(history_time("processingDate") == run_timestamp(run_ts)).limit(1).isEmpty()


def append_history_once(spark: SparkSession, batch: DataFrame, path: str, run_ts: dt.datetime | str) -> bool:
    """Append ``batch`` to the ORC history unless ``run_ts`` is already there; existing files are untouched.

    The batch is first written whole to a folder beside the history, and its files are then moved
    over one by one. A call after a stop writes the folder again if it was not complete, or else
    moves the files that are left. Returns True when it moved any.
    """
    staging = _staging(path, run_ts)
    if not (path_exists(spark, f"{staging}/_SUCCESS") and _data_files(spark, staging)):
        if history_has_run(spark, path, run_ts):
            return False
        batch.write.mode("overwrite").orc(staging)
    return _move_files(spark, staging, path) > 0


def _data_files(spark: SparkSession, folder: str) -> list:
    """Hadoop paths of the part files directly under ``folder``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath() for f in fs.listStatus(hadoop) if f.getPath().getName().startswith("part-")]


def _move_files(spark: SparkSession, source: str, target: str) -> int:
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop(target))
    files = _data_files(spark, source)
    for file in files:
        if not fs.rename(file, hadoop(target, file.getName())):
            raise OSError(f"could not move {file.toString()} to {target}")
    return len(files)


def stamp(df: DataFrame, name: str, run_ts: dt.datetime | str, as_string: bool = False) -> DataFrame:
    """Add the run time as a timestamp, or as ``yyyy-MM-dd HH:mm:ss`` text."""
    value = F.lit(run_timestamp_str(run_ts)) if as_string else run_timestamp(run_ts)
    return df.withColumn(name, value)
