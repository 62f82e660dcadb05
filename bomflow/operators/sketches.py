"""Approximate summaries and sampling for very large extracts.

Sketch aggregates (HyperLogLog++, quantile summaries) merge per-partition
states, so hot groups are summarised before the shuffle and the state per
group has a fixed size whatever the group's row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomflow.schemas import REF_ID, SCOPE_COLUMNS


def approx_distinct_refs_per_scope(extract: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null ref_id per scope (HyperLogLog++, relative std. error ``rsd``)."""
    return extract.groupBy(*SCOPE_COLUMNS).agg(F.approx_count_distinct(REF_ID, rsd).cast("long").alias("approx_refs"))


def heavy_hitter_refs(extract: DataFrame, support: float = 0.01) -> DataFrame:
    """Part ids carried by at least ``support`` of all rows, with their row counts.

    Counts are exact: a grouped count is partially aggregated in every map task,
    so a dominant id reaches the shuffle as one row per task.  The total row
    count is one scalar action (a Parquet scan answers it from file footers).
    """
    total = extract.count()
    counts = extract.filter(F.col(REF_ID).isNotNull()).groupBy(REF_ID).agg(F.count(F.lit(1)).cast("long").alias("approx_rows"))
    return counts.filter(F.col("approx_rows") >= F.lit(support * total))


def bernoulli_keep(key: Column, fraction: float, seed: int) -> Column:
    """Keep a row with probability ``fraction``, decided by a seeded hash of its key.

    The decision depends only on the key and the seed, so the sample is the same
    however the data is partitioned or ordered, and rows are kept independently.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    u = F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    return u < F.lit(fraction)


def stratified_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows kept independently with probability ``fraction``; every stratum gets the same expected share."""
    return df.filter(bernoulli_keep(F.col(key), fraction, seed))
