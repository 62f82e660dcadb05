"""Data-quality checks on the raw extract: profiles, repeats, conflicts and spellings.

Counting is done in two grouped stages (value-level, then key-level) so each
stage is partially aggregated before its shuffle; no step gathers a whole group
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomflow.operators.hierarchy import ref_code_lookup
from bomflow.schemas import CODE, DISCIPLINE, EXTRACT_COLUMNS, NODE_COLUMNS, PARENT_TYPE, PATH, REF_ID


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) for every row and listed column (value kept as string)."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.column_name", "kv.value")


def extract_column_profile(extract: DataFrame, columns: Sequence[str] = EXTRACT_COLUMNS) -> DataFrame:
    """Per column: rows, nulls, empty strings, distinct non-null values and longest value (characters)."""
    per_value = _unpivot(extract, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).cast("long").alias("n_empty"),
        F.count("value").cast("long").alias("n_distinct"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )


def extract_exact_duplicates(extract: DataFrame, columns: Sequence[str] = EXTRACT_COLUMNS) -> DataFrame:
    """Each whole row that occurs at least twice, with its number of copies (null equals null)."""
    counts = extract.groupBy(*columns).agg(F.count(F.lit(1)).cast("long").alias("n_copies"))
    return counts.filter(F.col("n_copies") >= 2)


def duplicate_path_conflicts(extract: DataFrame) -> DataFrame:
    """Paths whose rows disagree in any of the 21 node columns: row and variant counts."""
    rows = extract.select(*NODE_COLUMNS).filter(F.col(PATH).isNotNull())
    variants = rows.groupBy(*NODE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_path = variants.groupBy(PATH).agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_variants")
    )
    return per_path.filter(F.col("n_variants") >= 2)


def ref_id_code_conflicts(nodes: DataFrame) -> DataFrame:
    """Part ids whose nodes carry two or more distinct own codes (null counted as one), with the chosen one."""
    real = nodes.filter(F.col(REF_ID).isNotNull())
    per_code = real.groupBy(REF_ID, CODE).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_code.groupBy(REF_ID).agg(
        F.sum("n").cast("long").alias("n_nodes"),
        F.count(F.lit(1)).cast("long").alias("n_codes"),
        F.sort_array(F.collect_list(CODE)).alias("codes"),
    ).filter(F.col("n_codes") >= 2)
    chosen = ref_code_lookup(nodes).select(REF_ID, F.col(CODE).alias("chosen_code"))
    return per_id.join(chosen, REF_ID, "left").select(REF_ID, "n_nodes", "n_codes", "codes", "chosen_code")


def discipline_value_audit(extract: DataFrame, columns: Sequence[str] = (DISCIPLINE, PARENT_TYPE)) -> DataFrame:
    """Every spelling of the discipline columns with its count and canonical form (trimmed, upper case)."""
    counts = _unpivot(extract, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    trimmed = F.upper(F.trim(F.col("value")))
    canonical = F.when(trimmed != "", trimmed)
    return counts.select(
        "column_name", "value", "n_rows", canonical.alias("canonical"),
        F.coalesce(F.col("value") == canonical, F.lit(False)).alias("is_exact"),
    )
