"""The parts job: OCI/IND parts entering from another discipline, with inherited code and class.

Stages: extract -> nodes (one row per path) -> targets (boundary parts) ->
inherited code (nearest coded ancestor) -> the 22 published string columns.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomflow.functions.text import strip_banner
from bomflow.functions.times import run_timestamp_text
from bomflow.operators.hierarchy import (
    boundary_parts,
    extract_nodes,
    inherit_from_ancestor,
    oci_ind_class,
    parts_nodes,
    ref_code_lookup,
)
from bomflow.schemas import INHERITED_CONFIG, LOCAL_CONFIG, NODE_COLUMNS, PARTS_SOURCES, PATH, REF_ID
from bomflow.session import materialised
from bomflow.sources.tables import require_columns


@dataclass
class PartsStages:
    """The intermediate tables of one parts run (all lazy)."""

    extract: DataFrame
    nodes: DataFrame
    targets: DataFrame
    lookup: DataFrame
    inherited: DataFrame
    parts: DataFrame


def shape_parts(inherited: DataFrame, run_ts: dt.datetime | str | Column) -> DataFrame:
    """The 22 published string columns from targets carrying ``value`` (the inherited code).

    ``run_ts`` is the run time, or a column with its text.
    """
    cols = []
    for name, source in PARTS_SOURCES:
        if source in (INHERITED_CONFIG, LOCAL_CONFIG):
            cols.append(strip_banner(source).alias(name))
        elif source is not None:
            cols.append(F.col(source).cast("string").alias(name))
    cols.append(F.col("value").cast("string").alias("GFE"))
    cols.append(oci_ind_class().cast("string").alias("ociInd"))
    cols.append((run_ts if isinstance(run_ts, Column) else run_timestamp_text(run_ts)).alias("processingDate"))
    return inherited.select(*cols)


def parts_stages(
    extract: DataFrame, run_ts: dt.datetime | str, on_missing: str = "stop", write_nodes: bool = False, nodes_note: str | None = None
) -> PartsStages:
    """Build every stage of the parts job from an extract with the 21 node columns.

    With ``write_nodes`` the nodes are written to the work folder first. Otherwise every stage that
    reads them sorts them anew. A resumed run finds the nodes of its earlier attempt by ``nodes_note``.
    """
    require_columns(extract, NODE_COLUMNS, "parts source")
    nodes = extract_nodes(extract)
    if write_nodes:
        nodes = materialised(nodes, "nodes", nodes_note)
    targets = boundary_parts(nodes)
    lookup = ref_code_lookup(nodes)
    inherited = inherit_from_ancestor(targets, nodes, on_missing=on_missing, lookup=lookup)
    return PartsStages(extract, nodes, targets, lookup, inherited, shape_parts(inherited, run_ts))


def parts_table(extract: DataFrame, run_ts: dt.datetime | str, on_missing: str = "stop") -> DataFrame:
    """The published parts table for one run.

    Whole rows are shuffled once, by their parent's path, and not written in between.
    """
    require_columns(extract, NODE_COLUMNS, "parts source")
    nodes = parts_nodes(extract)
    inherited = inherit_from_ancestor(boundary_parts(nodes), nodes, on_missing=on_missing)
    return shape_parts(inherited, run_ts)


def nearest_coded_ancestor(extract: DataFrame, on_missing: str = "stop") -> DataFrame:
    """Per target: path, inherited value, deciding distance and status."""
    nodes = extract_nodes(extract)
    inherited = inherit_from_ancestor(boundary_parts(nodes), nodes, on_missing=on_missing)
    return inherited.select(PATH, "value", "distance", "status")


def nearest_coded_ancestor_all_nodes(extract: DataFrame) -> DataFrame:
    """The inheritance rule applied to every node, whatever its discipline or parent type."""
    nodes = extract_nodes(extract)
    inherited = inherit_from_ancestor(nodes.select(PATH), nodes, lookup=ref_code_lookup(nodes))
    return inherited.select(PATH, "value", "distance", "status")


def stage_row_counts(stages: PartsStages) -> DataFrame:
    """Audit table (stage, n_rows) of the parts job, as one plan of single-row aggregates.

    The branches share their upstream exchanges, which Spark reuses within the plan.
    """
    def one(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows")

    extract = stages.extract
    parts = [
        one("input", extract),
        one("null_paths", extract.filter(F.col(PATH).isNull())),
        one("nodes", stages.nodes),
        one("targets", stages.targets),
        one("lookup_keys", stages.lookup.select(REF_ID)),
        one("output", stages.parts),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
