"""Load delimited extract files into the extract table, run by run.

A run that the files deliver is replaced as a whole: its old rows go and all new ones come in. Runs
that they don't deliver stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomflow.operators.extraction import TS, with_extraction_time
from bomflow.operators.relational import null_safe_join
from bomflow.schemas import EXTRACT_COLUMNS, SCOPE_COLUMNS
from bomflow.session import materialised
from bomflow.sinks.catalog import replace_rows
from bomflow.sources.delimited import parse_extract_lines, quarantined_lines

_RUN = [f"_{c}" for c in SCOPE_COLUMNS]


@dataclass
class LoadTargets:
    """Where a load writes: the extract's catalog table, the folder of its versions, and two quarantines."""

    table: str
    versions: str
    bad_lines: str
    bad_times: str


def _with_run(extract: DataFrame) -> DataFrame:
    """The extract with its parsed time and the scope as files can tell it, where a null name is ''."""
    names = {f"_{c}": F.coalesce(F.col(c), F.lit("")) for c in SCOPE_COLUMNS}
    return with_extraction_time(extract).withColumns(names)


def replace_runs(extract: DataFrame, delivered: DataFrame) -> DataFrame:
    """``extract`` with the runs of ``delivered`` in place of its own rows of the same runs.

    A run is a filter, family, body and parsed time; different texts of one time are the same run.
    Rows whose time doesn't parse belong to no run: those of ``extract`` stay, those of
    ``delivered`` are left out. Repeated rows stay repeated.
    """
    new = _with_run(delivered).filter(F.col(TS).isNotNull())
    # One row per run, written first: knowing its size, Spark broadcasts it rather than shuffle the extract.
    runs = materialised(new.select(*_RUN, TS).distinct(), "delivered-runs")
    kept = null_safe_join(_with_run(extract), runs, [*_RUN, TS], "left_anti")
    return kept.select(*EXTRACT_COLUMNS).unionByName(new.select(*EXTRACT_COLUMNS))


def load_extract_lines(spark: SparkSession, lines: DataFrame, targets: LoadTargets, stop_after: str | None = None) -> None:
    """Load raw lines (file_name, line_no, line) into the extract table.

    First come the quarantines, which hold what this load rejects: lines with a wrong field count,
    and rows whose extraction time doesn't parse. Then the table is replaced in one step. So a load
    that stopped anywhere can be repeated, and one that is repeated changes nothing. ``stop_after``
    ends the load behind 'bad_lines' or 'bad_times', as an interruption would.
    """
    quarantined_lines(lines).write.mode("overwrite").orc(targets.bad_lines)
    if stop_after == "bad_lines":
        return
    parsed = materialised(parse_extract_lines(lines), "parsed-lines")
    with_extraction_time(parsed).filter(F.col(TS).isNull()).drop(TS).write.mode("overwrite").orc(targets.bad_times)
    if stop_after == "bad_times":
        return
    replace_rows(spark, targets.table, replace_runs(spark.table(targets.table), parsed), targets.versions)
