"""Extraction runs: parsed times per scope, latest runs, gaps, diffs and time travel.

A scope is (filter_name, family_name, body_name); a null in any of them is a
value of its own, so joins on scopes are null-safe.  Per-scope work is done on
distinct (scope, time) rows, whose number grows with the number of runs, not
with the rows of a run; whole-row joins key on (scope, time) and rely on AQE to
broadcast the small side or split a hot run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bomflow.functions.times import extraction_time, extraction_time_text, malformed_time_reason, run_timestamp
from bomflow.operators.relational import null_safe_join, rename_columns
from bomflow.schemas import EXTRACT_COLUMNS, PATH, PERIMETER_RENAMES, SCOPE_COLUMNS, TS_TEXT

TS = "extraction_ts"


def with_extraction_time(extract: DataFrame, name: str = TS) -> DataFrame:
    """Add the parsed extraction time (null when malformed)."""
    return extract.withColumn(name, extraction_time(TS_TEXT))


def perimeter_latest_extraction(extract: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Latest parsed extraction time per scope, stamped with the run time (5 perimeter columns).

    All rows of one run share their time text, so (scope, text) pairs are
    deduplicated first -- partially, inside each map task -- and each distinct
    text is parsed once instead of once per row.
    """
    runs = extract.select(*SCOPE_COLUMNS, TS_TEXT).distinct()
    parsed = runs.select(*SCOPE_COLUMNS, extraction_time(TS_TEXT).alias("timestampExtraction"))
    latest = parsed.groupBy(*SCOPE_COLUMNS).agg(F.max("timestampExtraction").alias("timestampExtraction"))
    return rename_columns(latest, PERIMETER_RENAMES).withColumn("processingTime", run_timestamp(run_ts))


def extraction_time_parse(extract: DataFrame) -> DataFrame:
    """Each distinct non-null extraction-time text with its normalised text and parsed time."""
    texts = extract.select(TS_TEXT).filter(F.col(TS_TEXT).isNotNull()).distinct()
    return texts.select(
        TS_TEXT, extraction_time_text(TS_TEXT).alias("normalized_text"), extraction_time(TS_TEXT).alias(TS)
    )


def malformed_extraction_times(extract: DataFrame) -> DataFrame:
    """Distinct extraction-time values (null included) that do not parse, with a reason and a row count."""
    counts = extract.groupBy(TS_TEXT).agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        counts.withColumn("reason", malformed_time_reason(TS_TEXT))
        .filter(F.col("reason").isNotNull())
        .select(TS_TEXT, "reason", "n_rows")
    )


def distinct_extractions(extract: DataFrame) -> DataFrame:
    """Distinct (filter, family, body, raw time text); nothing is parsed."""
    return extract.select(*SCOPE_COLUMNS, TS_TEXT).distinct()


def extraction_history_per_scope(extract: DataFrame) -> DataFrame:
    """Per scope: rows, distinct parsed times, first and last time, rows whose time did not parse."""
    per_text = extract.groupBy(*SCOPE_COLUMNS, TS_TEXT).agg(F.count(F.lit(1)).alias("n"))
    per_time = with_extraction_time(per_text).groupBy(*SCOPE_COLUMNS, TS).agg(F.sum("n").alias("n"))
    return per_time.groupBy(*SCOPE_COLUMNS).agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count(TS).cast("long").alias("n_extractions"),
        F.min(TS).alias("first_extraction"),
        F.max(TS).alias("last_extraction"),
        F.coalesce(F.sum(F.when(F.col(TS).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_unparsed"),
    )


def extraction_row_counts(extract: DataFrame) -> DataFrame:
    """Rows and distinct non-null paths per (scope, parsed time); unparsed times form one null-time row."""
    parsed = with_extraction_time(extract.select(*SCOPE_COLUMNS, PATH, TS_TEXT))
    per_path = parsed.groupBy(*SCOPE_COLUMNS, TS, PATH).agg(F.count(F.lit(1)).alias("n"))
    return per_path.groupBy(*SCOPE_COLUMNS, TS).agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(PATH).cast("long").alias("n_paths")
    )


def scope_times(extract: DataFrame) -> DataFrame:
    """Distinct (scope, parsed time), nulls dropped."""
    parsed = with_extraction_time(extract.select(*SCOPE_COLUMNS, TS_TEXT))
    return parsed.filter(F.col(TS).isNotNull()).select(*SCOPE_COLUMNS, TS).distinct()


def _neighbours(times: DataFrame) -> DataFrame:
    """Each (scope, time) with the scope's previous and next time.

    The window is partitioned by scope over distinct times only: one row per run.
    """
    w = Window.partitionBy(*SCOPE_COLUMNS).orderBy(TS)
    return times.select(
        *SCOPE_COLUMNS, TS, F.lag(TS).over(w).alias("prev_ts"), F.lead(TS).over(w).alias("next_ts")
    )


def extraction_gaps(extract: DataFrame) -> DataFrame:
    """Per scope, the longest interval between consecutive distinct extraction times (earliest on ties)."""
    scopes = extract.select(*SCOPE_COLUMNS).distinct()
    gaps = (
        _neighbours(scope_times(extract))
        .filter(F.col("prev_ts").isNotNull())
        .select(
            *SCOPE_COLUMNS,
            F.struct(
                (F.unix_timestamp("prev_ts") - F.unix_timestamp(TS)).alias("neg_gap"),
                F.col("prev_ts").alias("gap_start"),
                F.col(TS).alias("gap_end"),
            ).alias("g"),
        )
    )
    widest = gaps.groupBy(*SCOPE_COLUMNS).agg(F.min("g").alias("g"))
    joined = null_safe_join(scopes, widest, SCOPE_COLUMNS, "left")
    return joined.select(
        *SCOPE_COLUMNS,
        (-F.col("g.neg_gap")).cast("long").alias("max_gap_seconds"),
        F.col("g.gap_start").alias("gap_start"),
        F.col("g.gap_end").alias("gap_end"),
    )


def extraction_diff(extract: DataFrame) -> DataFrame:
    """Paths added and removed between each extraction of a scope and the one before it.

    Every join keys on (scope, time, path) or (scope, time), and anti-joins keep
    one row per path, so a large run is spread over many partitions.
    """
    parsed = with_extraction_time(extract.select(*SCOPE_COLUMNS, PATH, TS_TEXT))
    present = parsed.filter(F.col(TS).isNotNull() & F.col(PATH).isNotNull()).select(*SCOPE_COLUMNS, TS, PATH).distinct()
    links = _neighbours(present.select(*SCOPE_COLUMNS, TS).distinct())
    timed = null_safe_join(present, links, SCOPE_COLUMNS + [TS], "inner")
    # Added at t: present at t, absent at prev(t).
    cur = timed.filter(F.col("prev_ts").isNotNull()).select(*SCOPE_COLUMNS, TS, PATH, F.col("prev_ts").alias("_other"))
    # Removed at next(t): present at t, absent at next(t).
    old = timed.filter(F.col("next_ts").isNotNull()).select(
        *SCOPE_COLUMNS, F.col("next_ts").alias(TS), PATH, F.col("next_ts").alias("_other")
    )
    probe = present.select(*SCOPE_COLUMNS, F.col(TS).alias("_other"), PATH)
    added = null_safe_join(cur, probe, SCOPE_COLUMNS + ["_other", PATH], "left_anti")
    removed = null_safe_join(old, probe, SCOPE_COLUMNS + ["_other", PATH], "left_anti")
    return added.select(*SCOPE_COLUMNS, TS, PATH, F.lit("added").alias("change")).unionByName(
        removed.select(*SCOPE_COLUMNS, TS, PATH, F.lit("removed").alias("change"))
    )


def extract_as_of(extract: DataFrame, as_of: dt.datetime | str | None) -> DataFrame:
    """Every row of each scope's last extraction at or before ``as_of`` (all of them when None).

    The chosen (scope, time) pairs are one row per scope; rows are kept by a
    semi-join on (scope, time), so repeats stay and no row is multiplied.
    """
    parsed = with_extraction_time(extract)
    eligible = parsed.filter(F.col(TS).isNotNull())
    if as_of is not None:
        eligible = eligible.filter(F.col(TS) <= run_timestamp(as_of))
    chosen = eligible.groupBy(*SCOPE_COLUMNS).agg(F.max(TS).alias(TS))
    kept = null_safe_join(parsed, chosen, SCOPE_COLUMNS + [TS], "left_semi")
    return kept.select(*EXTRACT_COLUMNS)


def latest_extraction_rows(extract: DataFrame) -> DataFrame:
    """Rows of the latest extraction of each scope, repeats kept."""
    return extract_as_of(extract, None)


def stale_perimeters(perimeter: DataFrame, run_ts: dt.datetime | str, max_age_days: int) -> DataFrame:
    """Scopes never parsed, or whose latest extraction is older than ``max_age_days`` at ``run_ts``."""
    if max_age_days <= 0:
        raise ValueError("max_age_days must be positive")
    run = run_timestamp(run_ts)
    age_seconds = F.unix_timestamp(run) - F.unix_timestamp("timestampExtraction")
    stale = F.col("timestampExtraction").isNull() | (age_seconds > F.lit(max_age_days * 86400))
    return perimeter.filter(stale).select(
        "filterName", "familyName", "bodyName", "timestampExtraction",
        F.floor(age_seconds / F.lit(86400)).cast("long").alias("age_days"),
    )


def extraction_volume_anomalies(extract: DataFrame, threshold: float = 3.5, min_runs: int = 3) -> DataFrame:
    """Runs whose row count departs from the scope's usual volume (robust z-score on log counts).

    Per scope, the median and the median absolute deviation of log row counts
    over its runs are taken; a run is flagged when its robust z-score exceeds
    ``threshold`` (in either direction) and the scope has at least ``min_runs``
    runs.  Every run is returned with its score so dashboards can rank them.
    """
    runs = extraction_row_counts(extract).filter(F.col(TS).isNotNull())
    runs = runs.withColumn("log_rows", F.log1p("n_rows"))
    med = runs.groupBy(*SCOPE_COLUMNS).agg(
        F.percentile("log_rows", 0.5).alias("med"), F.count(F.lit(1)).alias("n_runs")
    )
    with_med = null_safe_join(runs, med, SCOPE_COLUMNS, "inner")
    dev = with_med.withColumn("absdev", F.abs(F.col("log_rows") - F.col("med")))
    mad = dev.groupBy(*SCOPE_COLUMNS).agg(F.percentile("absdev", 0.5).alias("mad"))
    scored = null_safe_join(dev, mad, SCOPE_COLUMNS, "inner")
    # 1.4826 scales the MAD to a standard deviation under normality; a zero MAD falls back to 0.05 in log units.
    scale = F.greatest(F.col("mad") * 1.4826, F.lit(0.05))
    z = (F.col("log_rows") - F.col("med")) / scale
    return scored.select(
        *SCOPE_COLUMNS,
        TS,
        "n_rows",
        F.round(F.expm1("med")).cast("long").alias("typical_rows"),
        F.round(z, 3).alias("robust_z"),
        ((F.abs(z) > threshold) & (F.col("n_runs") >= min_runs)).alias("is_anomaly"),
    )
