"""The append-only parts history: current state, changes, validity stretches and merges.

Runs are told apart by ``processingDate`` read as a timestamp.  Per-id windows
hold one row per run in which the id appears, so their size is bounded by the
number of runs, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bomflow.functions.times import history_time
from bomflow.schemas import PARTS_COLUMNS, SCOPE_COLUMNS

RUN_TS = "_run_ts"


def with_run_time(history: DataFrame) -> DataFrame:
    return history.withColumn(RUN_TS, history_time("processingDate"))


def history_latest(history: DataFrame) -> DataFrame:
    """Each id's row from the latest run in which it appears, 22 columns unchanged.

    A grouped ``max`` over a struct led by the run time: partially aggregated,
    so repeated batches and hot ids collapse before the shuffle.
    """
    others = [c for c in PARTS_COLUMNS if c != "id"]
    best = F.max(F.struct(history_time("processingDate").alias(RUN_TS), *[F.col(c) for c in others])).alias("_b")
    return history.groupBy("id").agg(best).select("id", *[F.col(f"_b.{c}").alias(c) for c in others]).select(*PARTS_COLUMNS)


def history_code_changes(history: DataFrame) -> DataFrame:
    """Each run, after an id's first, where its GFE differs from its previous appearance."""
    runs = with_run_time(history.select("id", "processingDate", "GFE")).distinct()
    w = Window.partitionBy("id").orderBy(RUN_TS, "processingDate")
    prev = runs.withColumn("previous_GFE", F.lag("GFE").over(w)).withColumn("_n", F.row_number().over(w))
    changed = prev.filter((F.col("_n") > 1) & ~F.col("GFE").eqNullSafe(F.col("previous_GFE")))
    return changed.select("id", "processingDate", "previous_GFE", "GFE")


def history_scope_drift(history: DataFrame, scopes: DataFrame) -> DataFrame:
    """Each change of a part's GFE or ociInd since its previous run, per extraction scope that held it in either run.

    ``scope_change`` tells whether the later run kept, gained or lost the scope; it is 'unknown',
    with null scope columns, for a change without any scope. A part's scopes in one run are
    gathered in an array, which the number of scopes bounds.
    """
    values = ["GFE", "ociInd"]
    runs = with_run_time(history.select("id", "processingDate", *values)).distinct()
    w = Window.partitionBy("id").orderBy(RUN_TS, "processingDate")
    before = runs.select("*", *[F.lag(c).over(w).alias(f"previous_{c}") for c in ["processingDate", *values]])
    differs = [~F.col(c).eqNullSafe(F.col(f"previous_{c}")) for c in values]
    changes = before.filter(F.col("previous_processingDate").isNotNull() & (differs[0] | differs[1]))
    held = scopes.groupBy("id", "processingDate").agg(F.collect_set(F.struct(*SCOPE_COLUMNS)).alias("now"))
    earlier = held.select("id", F.col("processingDate").alias("previous_processingDate"), F.col("now").alias("past"))
    both = changes.join(held, ["id", "processingDate"], "left").join(earlier, ["id", "previous_processingDate"], "left")
    now, past = (F.coalesce(c, F.array().cast(held.schema["now"].dataType)) for c in ("now", "past"))
    marked = F.concat(
        F.transform(F.array_intersect(now, past), lambda s: F.struct(s.alias("scope"), F.lit("kept").alias("change"))),
        F.transform(F.array_except(now, past), lambda s: F.struct(s.alias("scope"), F.lit("gained").alias("change"))),
        F.transform(F.array_except(past, now), lambda s: F.struct(s.alias("scope"), F.lit("lost").alias("change"))),
    )
    return both.withColumn("s", F.explode_outer(marked)).select(
        "processingDate", "id", "previous_GFE", "GFE", "previous_ociInd", "ociInd",
        *[F.col(f"s.scope.{c}").alias(c) for c in SCOPE_COLUMNS],
        F.coalesce("s.change", F.lit("unknown")).alias("scope_change"),
    )


def run_index(history: DataFrame) -> DataFrame:
    """Distinct run times numbered 1..R in time order.

    The window runs over the distinct runs only (one row per publish run), a
    table that grows with the number of runs, not with the data.
    """
    runs = with_run_time(history.select("processingDate")).select(RUN_TS).filter(F.col(RUN_TS).isNotNull()).distinct()
    w = Window.orderBy(RUN_TS)
    return runs.select(RUN_TS, F.row_number().over(w).alias("_run"), F.lead(RUN_TS).over(w).alias("_next_ts"))


def history_validity_intervals(history: DataFrame) -> DataFrame:
    """One row per maximal stretch of consecutive runs in which an id keeps one (GFE, ociInd)."""
    runs = run_index(history)
    present = with_run_time(history.select("id", "GFE", "ociInd", "processingDate")).select("id", "GFE", "ociInd", RUN_TS).distinct()
    numbered = present.join(runs, RUN_TS, "inner")
    w = Window.partitionBy("id", "GFE", "ociInd").orderBy("_run")
    islands = numbered.withColumn("_island", F.col("_run") - F.row_number().over(w))
    stretch = islands.groupBy("id", "GFE", "ociInd", "_island").agg(
        F.min(RUN_TS).alias("valid_from"), F.max(F.struct("_run", "_next_ts")).alias("_last")
    )
    return stretch.select("id", "GFE", "ociInd", "valid_from", F.col("_last._next_ts").alias("valid_to"))


def history_repeated_batches(history: DataFrame) -> DataFrame:
    """Per processingDate: rows, distinct rows and the copy factor."""
    distinct_rows = history.groupBy(*PARTS_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_run = distinct_rows.groupBy("processingDate").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_distinct")
    )
    return per_run.select(
        "processingDate", "n_rows", "n_distinct",
        (F.col("n_rows") / F.col("n_distinct")).cast("double").alias("copies"),
        (F.col("n_rows") > F.col("n_distinct")).alias("repeated"),
    )


def latest_run_rows(history: DataFrame) -> DataFrame:
    """Distinct rows of the run with the greatest processingDate (as a timestamp)."""
    timed = with_run_time(history)
    last = timed.agg(F.max(RUN_TS).alias(RUN_TS))
    return timed.join(last, RUN_TS, "left_semi").select(*PARTS_COLUMNS).distinct()


def snapshot_diff(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Ids added, removed or changed between two parts tables (null-safe per column)."""
    compared = [c for c in PARTS_COLUMNS if c not in ("id", "processingDate")]
    cur = current.select("id", *[F.col(c).alias(f"c_{c}") for c in compared], F.lit(True).alias("_in_cur"))
    prev = previous.select("id", *[F.col(c).alias(f"p_{c}") for c in compared], F.lit(True).alias("_in_prev"))
    joined = cur.join(prev, "id", "full_outer")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"c_{c}").eqNullSafe(F.col(f"p_{c}")), F.lit(c)) for c in compared])
    )
    in_cur = F.coalesce("_in_cur", F.lit(False))
    in_prev = F.coalesce("_in_prev", F.lit(False))
    change = F.when(in_cur & ~in_prev, "added").when(in_prev & ~in_cur, "removed").when(F.size(diffs) > 0, "changed")
    empty = F.array().cast("array<string>")
    out = joined.select(
        "id", change.alias("change"), F.when(in_cur & in_prev, diffs).otherwise(empty).alias("changed_columns")
    )
    return out.filter(F.col("change").isNotNull())


def upsert_by_id(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows replace target rows of the same id; other target rows stay; nothing is deleted."""
    kept = target.join(batch.select("id"), "id", "left_anti")
    return batch.select(*PARTS_COLUMNS).unionByName(kept.select(*PARTS_COLUMNS))
