"""Rebuild the parts history: what the parts job would have published at every past run time.

All runs come from one plan. A run sees the extract rows up to its time, so from one run to the next
the row that survives for a path only changes when a smaller one arrives. Each survivor is
therefore kept once, with the runs it holds for, and is spread over them only at the end. The runs
are numbered in time order; their list is short (one entry per run of the job) and part of the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomflow.functions.codes import is_valid_code
from bomflow.functions.times import history_time
from bomflow.operators.extraction import TS, with_extraction_time
from bomflow.operators.hierarchy import (
    PARENT_KEY, boundary_parts, decision_columns, packed_decision, parent_ancestors, with_parent_key, without_unpublished
)
from bomflow.plans.parts import shape_parts
from bomflow.schemas import CODE, NODE_COLUMNS, PATH, REF_ID, TS_TEXT

FIRST, AFTER = "_first_run", "_after_run"


def run_times(history: DataFrame) -> list[tuple[dt.datetime, list[str]]]:
    """The run times of a parts history in order, each with the texts that stand for it; texts that are no time are left out."""
    texts = history.select("processingDate", history_time("processingDate").alias("ts")).filter("ts is not null").distinct()
    rows = texts.groupBy("ts").agg(F.sort_array(F.collect_list("processingDate")).alias("texts")).orderBy("ts")
    return [(r.ts, r.texts) for r in rows.select(F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("ts"), "texts").collect()]


def _runs_between(first: Column, after: Column) -> Column:
    return F.sequence(first, after - 1)


def surviving_nodes(extract: DataFrame, times: list[str]) -> DataFrame:
    """The node rows of all runs, each with the numbers of its first run and of the run that no longer has it.

    Of the rows that share a path and had been extracted by a run, the least by the other columns
    survives, as in ``extract_nodes``.
    """
    known = [F.lit(t).cast("timestamp") for t in times]
    seen = with_extraction_time(extract).filter(F.col(PATH).isNotNull() & (F.col(TS) <= known[-1]))
    # One flat CASE, so that Spark parses a row's time once; inside a lambda over the runs it would do so for each.
    seen = seen.withColumn(FIRST, F.coalesce(*[F.when(F.col(TS) <= t, F.lit(run)) for run, t in enumerate(known)]))
    # All windows are per path, so that whole rows are shuffled once.
    by_value = Window.partitionBy(PATH).orderBy(*[F.col(c).asc_nulls_first() for c in NODE_COLUMNS[1:]], FIRST)
    by_run = Window.partitionBy(PATH).orderBy(FIRST)
    ranked = seen.select(*NODE_COLUMNS, FIRST).withColumn("_rank", F.row_number().over(by_value))
    # The rows of one run are peers in this order, so at most one of them is left.
    ranked = ranked.withColumn("_best", F.min("_rank").over(by_run))
    kept = ranked.filter(F.col("_rank") == F.col("_best")).drop("_rank", "_best")
    return kept.withColumn(AFTER, F.coalesce(F.lead(FIRST).over(by_run), F.lit(len(times))))


def _shuffled_by(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys``, before each is spread over its runs.

    All shuffle partitions are used: adaptive execution would merge them by their size now, and the
    rows of the runs would then fill a task's memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def codes_by_run(nodes: DataFrame) -> DataFrame:
    """(ref_key, codes): for each part id the own code of its node with the smallest path, by run; runs without such a node are absent."""
    least = F.min(F.struct(PATH, CODE)).alias("least")
    # Reduced per stretch of runs first: there are few of them, however many nodes share an id.
    stretches = nodes.filter(F.col(REF_ID).isNotNull()).groupBy(REF_ID, FIRST, AFTER).agg(least)
    # Shuffled by id before they are spread over their runs, which serves both groupings below.
    runs = _shuffled_by(stretches, REF_ID).select(REF_ID, "least", F.explode(_runs_between(F.col(FIRST), F.col(AFTER))).alias("run"))
    each = runs.groupBy(REF_ID, "run").agg(F.min("least").alias("least"))
    codes = F.map_from_entries(F.collect_list(F.struct("run", F.struct(F.col(f"least.{CODE}").alias("code")))))
    return each.groupBy(F.col(REF_ID).alias("ref_key")).agg(codes.alias("codes"))


def decisions_by_run(parents: DataFrame, codes: DataFrame, n_runs: int) -> DataFrame:
    """For each parent key a map from run to its nearest deciding ancestor, packed; runs where nothing decides are absent."""
    marked = parent_ancestors(parents).join(codes, "ref_key", "left").select(*PARENT_KEY, "distance", "codes")
    # As with the codes: one shuffle by parent, before the runs multiply the rows.
    runs = _shuffled_by(marked, *PARENT_KEY).select(*PARENT_KEY, "distance", "codes", F.explode(_runs_between(F.lit(0), F.lit(n_runs))).alias("run"))
    runs = runs.select(*PARENT_KEY, "distance", "run", F.try_element_at("codes", F.col("run")).alias("node"))
    valid = is_valid_code(F.col("node.code"))
    deciding = runs.filter(valid | F.col("node").isNull())
    nearest = deciding.groupBy(*PARENT_KEY, "run").agg(F.min(packed_decision(F.col("distance"), valid, F.col("node.code"))).alias("p"))
    return nearest.groupBy(*PARENT_KEY).agg(F.map_from_entries(F.collect_list(F.struct("run", "p"))).alias("decisions"))


def backfilled_history(extract: DataFrame, history: DataFrame) -> DataFrame:
    """The parts table of every run in ``history``, computed from what had been extracted by then.

    Each batch equals ``parts_table`` over the extract rows whose time is at or before the run's.
    Nothing but the run times is taken from ``history``; ``processingDate`` is written as it is there.
    """
    runs = run_times(history)
    if not runs:
        return shape_parts(extract.limit(0).withColumn("value", F.lit("0")), F.lit(""))
    # Whether a path's copies can differ in what is published is known from all runs, so it holds for each.
    rows = without_unpublished(extract.select(*NODE_COLUMNS, TS_TEXT).filter(F.col(PATH).isNotNull()))
    nodes = surviving_nodes(rows, [t for t, _ in runs])
    targets = with_parent_key(boundary_parts(nodes))
    decisions = decisions_by_run(targets.select(*PARENT_KEY).distinct(), codes_by_run(nodes), len(runs))
    found = targets.join(decisions, PARENT_KEY, "left").withColumn("_run", F.explode(_runs_between(F.col(FIRST), F.col(AFTER))))
    value = decision_columns(F.try_element_at("decisions", F.col("_run")))[0]
    texts = F.array(*[F.array(*map(F.lit, t)) for _, t in runs])
    stamped = found.withColumn("value", F.coalesce(value, F.lit("0"))).withColumn("_stamp", F.explode(F.get(texts, F.col("_run"))))
    return shape_parts(stamped, F.col("_stamp"))
