"""Generic relational operators: renaming, deduplication, null-safe joins and row numbers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact name, in one projection, whatever the case-sensitivity setting."""
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One whole row per key: the least by ``order`` (ascending, nulls first, strings by code point).

    Planned as ``row_number() = 1`` over a window, which Spark turns into a
    partial group limit before the shuffle and a final one after it: a key
    repeated across many input partitions -- or a hot key holding a large share
    of the rows -- reaches the exchange as one row per map task.  Columns not in
    ``keys`` or ``order`` break remaining ties, so the choice is deterministic.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranking = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in [*order, *rest]])
    return df.withColumn("_rank", F.row_number().over(ranking)).filter(F.col("_rank") == 1).drop("_rank")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null; the result keeps the left key columns once.

    The right keys are renamed first, so the same lineage may appear on both sides
    (self-joins) without ambiguous references.
    """
    renamed = right.select(
        *[F.col(f"`{c}`").alias(f"_r_{c}") if c in keys else F.col(f"`{c}`") for c in right.columns]
    )
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])


def add_row_index(df: DataFrame, order_by: Sequence[str], name: str = "row_index") -> DataFrame:
    """Gap-free index from 0 in the total order ``order_by``, without a global window.

    The rows are range-partitioned and sorted, then checkpointed into the shared
    checkpoint folder so the partition contents and order are fixed.  Each row's
    position inside its partition comes from ``monotonically_increasing_id``;
    partition offsets are a running sum over one row per partition (a table
    bounded by the partition count, so it is broadcast).  ``order_by`` must be
    a total order (unique) for the index to be reproducible.
    """
    from bomflow.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid", "inner")
        .withColumn(name, (F.col("_offset") + local).cast("long"))
        .drop("_pid", "_mid", "_offset")
    )


def join_by_position(left: DataFrame, right: DataFrame, left_order: Sequence[str], right_order: Sequence[str], name: str = "position") -> DataFrame:
    """Pair the n-th row of ``left`` with the n-th row of ``right`` in their orders; the longer side loses its tail."""
    li = add_row_index(left, left_order, name)
    ri = add_row_index(right, right_order, name)
    return li.join(ri, name, "inner")
