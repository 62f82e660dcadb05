"""External ORC tables in the session catalog.

The declared schema is derived from the same StructType the files are written
with, so a table can never disagree with its files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bomflow.schemas import ddl


def register_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """Create the external ORC table ``name`` over ``path`` if absent, then refresh it.

    Refreshing drops cached file listings, so reads after a rewrite of ``path``
    return the new rows.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING ORC LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def replace_rows(spark: SparkSession, name: str, rows: DataFrame, versions: str) -> None:
    """Give the external table ``name`` the contents of ``rows``, which may read that same table.

    The rows are written to a new folder under ``versions``, in the table's format, and the table is
    then pointed there in one catalog operation. A stop at any moment leaves the table whole, as it
    was before or as it is after. Older folders stay, for readers that still use them.
    """
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Provider'").first()
    folder = f"{versions.rstrip('/')}/version-{uuid.uuid4().hex[:12]}"
    rows.select(*spark.table(name).columns).write.format(details.data_type).save(folder)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)


def describe_columns(spark: SparkSession, roles: dict[str, str]) -> DataFrame:
    """(table_role, position, column_name, data_type) for each registered table, positions from 1."""
    rows = []
    for role, name in roles.items():
        for pos, field in enumerate(spark.table(name).schema.fields, start=1):
            rows.append((role, pos, field.name, field.dataType.simpleString()))
    schema = "table_role string, position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)
