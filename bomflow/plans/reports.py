"""Dashboard reports over the parts table and the inheritance result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomflow.functions.paths import ancestor_keys
from bomflow.functions.times import extraction_time
from bomflow.operators.hierarchy import (
    FOUND,
    MISSING,
    NONE,
    ancestor_exists,
    node_depths,
    paths_per_ancestor,
)
from bomflow.operators.relational import null_safe_join
from bomflow.schemas import PATH, PLACEHOLDER_REF_ID, REF_ID, SCOPE_COLUMNS, TS_TEXT, ZONE


def gfe_class_distribution(parts: DataFrame) -> DataFrame:
    """Published parts per (GFE, ociInd)."""
    return parts.groupBy("GFE", "ociInd").agg(F.count(F.lit(1)).cast("long").alias("n_parts"))


def discipline_zone_rollup(parts: DataFrame) -> DataFrame:
    """Parts per (discipline, zone), per discipline and in total, with coded counts.

    A rollup in one aggregation; ``grouping_id`` tells a subtotal from a real null zone.
    """
    agg = parts.rollup("refVCustodiscipline", "architectureZone").agg(
        F.count(F.lit(1)).cast("long").alias("n_parts"),
        F.sum(F.when(F.col("GFE") != "0", 1).otherwise(0)).cast("long").alias("n_coded"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "discipline").otherwise("total")
    return agg.select(level.alias("level"), "refVCustodiscipline", "architectureZone", "n_parts", "n_coded")


def code_coverage_by_zone(inherited: DataFrame) -> DataFrame:
    """Per architecture zone of the targets: counts by inheritance status and the found share."""
    agg = inherited.groupBy(ZONE).agg(
        F.count(F.lit(1)).cast("long").alias("n_targets"),
        F.sum(F.when(F.col("status") == FOUND, 1).otherwise(0)).cast("long").alias("n_found"),
        F.sum(F.when(F.col("status") == MISSING, 1).otherwise(0)).cast("long").alias("n_missing"),
        F.sum(F.when(F.col("status") == NONE, 1).otherwise(0)).cast("long").alias("n_none"),
    )
    return agg.withColumn("found_share", (F.col("n_found") / F.col("n_targets")).cast("double"))


def tree_depth_profile(nodes: DataFrame, inherited: DataFrame) -> DataFrame:
    """Per root key: nodes, greatest depth, targets and targets whose code was found.

    ``inherited`` has one row, with a status, per target path and no other; the join on the unique path
    cannot multiply rows, and the grouping on the root key is partially
    aggregated, so a root holding most of the tree is not one task's work.
    """
    status = inherited.select(PATH, "status")
    depths = node_depths(nodes).filter(F.col(PATH).isNotNull())
    joined = depths.join(status, PATH, "left")
    return joined.groupBy("root_key").agg(
        F.count(F.lit(1)).cast("long").alias("n_nodes"),
        F.max("depth").cast("int").alias("max_depth"),
        F.count("status").cast("long").alias("n_targets"),
        F.sum(F.when(F.col("status") == FOUND, 1).otherwise(0)).cast("long").alias("n_found"),
    )


def approx_path_depth_quantiles(nodes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of node depth per root key.

    ``percentile_approx`` merges per-partition sketches, so a large tree is
    summarised before the shuffle; rank error is at most n / accuracy.
    """
    q = F.percentile_approx("depth", [0.5, 0.9, 0.99], accuracy)
    agg = node_depths(nodes).groupBy("root_key").agg(q.alias("q"))
    return agg.select(
        "root_key", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")
    )


def missing_ancestor_report(targets: DataFrame, nodes: DataFrame, inherited: DataFrame) -> DataFrame:
    """Ancestor keys of targets with no node, with targets affected and targets decided there."""
    # Counted per key first: a root id stands on every path of its tree, but is one row in the joins.
    affected = ancestor_exists(paths_per_ancestor(targets), nodes).filter(~F.col("has_node")).withColumnRenamed("n_paths", "n_targets")
    decider = F.element_at(ancestor_keys(PATH), -F.col("distance"))
    decided_at = (
        inherited.filter(F.col("status") == MISSING)
        .groupBy(decider.alias("ref_key"))
        .agg(F.count(F.lit(1)).cast("long").alias("n_decided"))
    )
    return affected.join(decided_at, "ref_key", "left").select(
        "ref_key", "n_targets", F.coalesce("n_decided", F.lit(0)).cast("long").alias("n_decided")
    )


def family_part_commonality(extract: DataFrame) -> DataFrame:
    """How many part ids each pair of vehicle families shares; pairs that share none are listed too.

    The pairs are built from each part's own families and from the list of all families, whose
    number does not grow with the extract. Nameless families and placeholder ids do not count.
    """
    used = extract.select(F.col("family_name").alias("family"), REF_ID).filter(
        (F.col("family") != "") & F.col(REF_ID).isNotNull() & (F.col(REF_ID) != PLACEHOLDER_REF_ID)
    ).distinct()
    sizes = used.groupBy("family").agg(F.count(F.lit(1)).alias("n"))
    listed = sizes.agg(F.sort_array(F.collect_list(F.struct("family", "n"))).alias("f"))
    later = listed.select("f", F.posexplode("f").alias("i", "a")).select("a", F.explode(F.slice("f", F.col("i") + 2, F.size("f"))).alias("b"))
    every = later.select(F.col("a.family").alias("family_a"), F.col("b.family").alias("family_b"), F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"))
    own = used.groupBy(REF_ID).agg(F.sort_array(F.collect_list("family")).alias("f")).filter(F.size("f") > 1)
    shared = own.select("f", F.posexplode("f").alias("i", "family_a")).select(
        "family_a", F.explode(F.slice("f", F.col("i") + 2, F.size("f"))).alias("family_b")
    ).groupBy("family_a", "family_b").agg(F.count(F.lit(1)).alias("n_common"))
    return every.join(shared, ["family_a", "family_b"], "left").fillna(0, ["n_common"])


def parts_per_scope(extract: DataFrame, parts: DataFrame, perimeter: DataFrame) -> DataFrame:
    """Each perimeter row with its published parts: all, those with a code, and those in the scope's latest extraction.

    A part belongs to every scope that has a row with its path, and counts once there.
    """
    coded = parts.select(F.col("id").alias(PATH), (F.col("GFE") != "0").alias("coded"))
    rows = extract.select(*SCOPE_COLUMNS, PATH, extraction_time(TS_TEXT).alias("t")).join(coded, PATH)
    # A part is in the latest extraction exactly if its own latest row is as late as the scope's.
    per_part = rows.groupBy(*SCOPE_COLUMNS, PATH, "coded").agg(F.max("t").alias("t"))
    per_time = per_part.groupBy(*SCOPE_COLUMNS, "t").agg(F.count(F.lit(1)).alias("n"), F.count_if("coded").alias("n_coded"))
    names = ["filterName", "familyName", "bodyName"]
    joined = null_safe_join(perimeter, per_time.toDF(*names, "t", "n", "n_found"), names, "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return joined.groupBy(*perimeter.columns).agg(
        total("n").alias("n_parts"),
        total("n_found").alias("n_coded"),
        total(F.when(F.col("t") == F.col("timestampExtraction"), F.col("n"))).alias("n_current"),
    )
