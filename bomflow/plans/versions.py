"""Repeated full extractions as a table of row versions.

Most rows are the same in one extraction as in the next. A version keeps such a row once, with the
time from which and up to which it was extracted, and any past state can be read from the versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bomflow.functions.times import run_timestamp
from bomflow.operators.extraction import TS, scope_times, with_extraction_time
from bomflow.operators.relational import null_safe_join
from bomflow.schemas import EXTRACT_COLUMNS, SCOPE_COLUMNS, TS_TEXT
from bomflow.session import materialised

CONTENT_COLUMNS = [c for c in EXTRACT_COLUMNS if c != TS_TEXT]


def row_versions(extract: DataFrame) -> DataFrame:
    """One row per content and unbroken stretch of its scope's extractions that have it: content, valid_from, valid_to.

    The content is every column but the extraction time; null equals null. ``valid_to`` is the scope's next
    extraction after the stretch, null when there is none. Content that returns has two versions.
    Rows whose time does not parse are left out. The extract is shuffled once, with one entry per content
    and run: repeated rows are dropped before.
    """
    by_scope = Window.partitionBy(*SCOPE_COLUMNS).orderBy(TS)
    runs = scope_times(extract).withColumns({"number": F.row_number().over(by_scope), "next": F.lead(TS).over(by_scope)})
    # One row per run, written first: knowing its size, Spark broadcasts it rather than shuffle the extract.
    runs = materialised(runs, "extraction-runs")
    timed = null_safe_join(with_extraction_time(extract).filter(F.col(TS).isNotNull()), runs, [*SCOPE_COLUMNS, TS], "inner")
    run = F.struct("number", F.col(TS).alias("time"), "next")
    found = timed.groupBy(*CONTENT_COLUMNS).agg(F.sort_array(F.collect_set(run)).alias("runs"))

    def without_neighbour(step: int):
        beside = lambda r, i: F.get("runs", i + step)["number"] == r["number"] + step
        return F.filter("runs", lambda r, i: ~F.coalesce(beside(r, i), F.lit(False)))

    stretches = F.arrays_zip(without_neighbour(-1).alias("first"), without_neighbour(1).alias("last"))
    return found.select(*CONTENT_COLUMNS, F.explode(stretches).alias("s")).select(
        *CONTENT_COLUMNS, F.col("s.first.time").alias("valid_from"), F.col("s.last.next").alias("valid_to")
    )


def contents_at(versions: DataFrame, time: dt.datetime | str) -> DataFrame:
    """The distinct contents that each scope's last extraction at or before ``time`` had."""
    at = run_timestamp(time)
    current = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.filter(current).select(*CONTENT_COLUMNS)


def write_versions(extract: DataFrame, path: str, bad_times: str) -> None:
    """Write the versions to ``path`` and the rows whose time does not parse to ``bad_times``, both as ORC, replacing what is there."""
    with_extraction_time(extract).filter(F.col(TS).isNull()).select(*EXTRACT_COLUMNS).write.mode("overwrite").orc(bad_times)
    row_versions(extract).write.mode("overwrite").orc(path)
