"""What to mend in the source data, so that more published parts inherit a sure code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bomflow.functions.paths import ancestor_keys
from bomflow.operators.hierarchy import (
    FOUND,
    PARENT_KEY,
    boundary_parts,
    extract_nodes,
    ref_code_lookup,
    resolve_parent_paths,
    with_parent_key,
)
from bomflow.operators.quality import ref_id_code_conflicts
from bomflow.schemas import PATH, REF_ID
from bomflow.session import materialised
from bomflow.sinks.catalog import register_table
from bomflow.sinks.files import write_snapshot

WORKLIST_SCHEMA = T.StructType(
    [
        T.StructField("ref_key", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("n_parts", T.LongType()),
        T.StructField("example_path", T.StringType()),
    ]
)


def correction_worklist(nodes: DataFrame) -> DataFrame:
    """Part ids to mend: ref_key, kind, n_parts (published parts concerned) and the smallest of their paths.

    * 'missing': no node has the id, and the search for a code stopped there.
    * 'uncoded': the id's code is invalid, and a part that found no code was searched past it.
    * 'conflict': the id's nodes disagree on the code that the part inherited from it.

    An id is of one kind only. Parts below the same parent are searched for together, so an id that
    lies on most paths costs one row per parent, added up before the shuffle.
    """
    targets = with_parent_key(boundary_parts(nodes))
    parents = targets.groupBy(*PARENT_KEY).agg(F.count(F.lit(1)).alias("n"), F.min(PATH).alias("example"))
    decided = parents.join(resolve_parent_paths(parents, ref_code_lookup(nodes)), PARENT_KEY, "left")

    found = F.coalesce(F.col("status") == FOUND, F.lit(False))
    climb = decided.select("n", "example", "distance", found.alias("found"), F.reverse(ancestor_keys("example")).alias("keys"))
    last = F.coalesce("distance", F.size("keys") + 1)
    kind = lambda i: F.when(i + 1 < last, "uncoded").when(F.col("found"), "conflict").otherwise("missing")
    visited = F.transform(F.slice("keys", 1, last), lambda key, i: F.struct(key.alias("ref_key"), kind(i).alias("kind")))
    concerned = F.array_distinct(F.filter(visited, lambda v: ~F.col("found") | (v["kind"] == "conflict")))
    per_id = climb.select("n", "example", F.inline(concerned)).groupBy("ref_key", "kind").agg(
        F.sum("n").alias("n_parts"), F.min("example").alias("example_path")
    )
    doubtful = ref_id_code_conflicts(nodes).select(F.col(REF_ID).alias("ref_key"), F.lit(True).alias("doubtful"))
    return per_id.join(doubtful, "ref_key", "left").filter((F.col("kind") != "conflict") | F.col("doubtful")).drop("doubtful")


def publish_worklist(spark: SparkSession, extract: DataFrame, path: str, table: str) -> None:
    """Replace the worklist's ORC snapshot at ``path`` and make it readable as the catalog table ``table``."""
    nodes = materialised(extract_nodes(extract), "nodes")
    write_snapshot(correction_worklist(nodes).select(*WORKLIST_SCHEMA.names), path)
    register_table(spark, table, WORKLIST_SCHEMA, path)
