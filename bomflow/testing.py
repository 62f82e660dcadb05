"""Helpers to compare a Spark result with a reference result, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from typing import Any

from pyspark.sql import DataFrame


def _norm(v: Any) -> Any:
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def normalized_rows(rows: list) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(sql: str, folder: str, tables: list[str]) -> tuple[list[str], list]:
    """Run ``sql`` in DuckDB with each table of ``folder`` registered as a view under its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder.rstrip('/')}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def diff(spark_df: DataFrame, names: list[str], ref_rows: list, limit: int = 5) -> str | None:
    """None when ``spark_df`` holds the same rows and column names as the reference; otherwise a report."""
    if list(spark_df.columns) != list(names):
        return f"columns differ: {spark_df.columns} vs {names}"
    got = normalized_rows(spark_df.collect())
    want = normalized_rows(ref_rows)
    if got == want:
        return None
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (
        f"rows differ: spark {sum(got.values())} vs reference {sum(want.values())}; "
        f"only in spark: {extra}; only in reference: {missing}"
    )
