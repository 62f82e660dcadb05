"""Catalog and Parquet sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def scan_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a catalog table, whole or projected; the projection reaches the file scan."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


def read_parquet_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``{folder}/{name}.parquet``, optionally projected to ``columns``."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def require_columns(df: DataFrame, columns: Sequence[str], what: str = "source") -> DataFrame:
    """Fail early, with the names, when ``df`` lacks any of ``columns`` (exact, case-sensitive)."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df
