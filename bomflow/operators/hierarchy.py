"""The occurrence tree: nodes, targets, ancestors and inherited codes.

The tree is only implicit: each row carries a materialised path, root first and
the occurrence itself last.  Ancestors are looked up by part id anywhere in the
extract (a segment's first KEY_WIDTH characters), not by path prefix.

Inheritance is one distributed plan whose number of Spark jobs does not depend
on the number of targets or on tree depth:

1. ``ref_code_lookup``: one (ref_id, code) row per part id, from the node with
   the smallest path.  It is not validated, so "invalid, climb" and "no row,
   stop" stay distinguishable.
2. Distinct parent paths of the targets are exploded into
   (parent_path, distance, key); siblings share one parent path, so they are
   resolved once.
3. A left join to the lookup marks each ancestor found / invalid / missing.
   The lookup grows with the data, so no broadcast is forced: AQE broadcasts it
   at run time when it is small.  Root ids are on every path, so they are the
   hot keys: adaptive execution splits the join partitions that they fill.
4. Per parent path the nearest deciding ancestor wins (grouped ``min`` over one
   long led by the distance, hash-aggregated partially before the shuffle).
5. The result is joined back to the targets and the default filled in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomflow.functions.codes import is_valid_code, normalize_code
from bomflow.functions.paths import ancestor_keys, parent_path, root_key, segment_key, segments, strip_trailing_sep, depth
from bomflow.operators.relational import first_by_order
from bomflow.schemas import (
    CODE,
    DISCIPLINE,
    EMPTY_PARENT_TYPE,
    EXT_REF,
    KEY_WIDTH,
    NODE_COLUMNS,
    PARENT_TYPE,
    PATH,
    PATH_SEP,
    PLACEHOLDER_REF_ID,
    REF_ID,
    TARGET_DISCIPLINES,
)

FOUND, MISSING, NONE = "found", "missing", "none"
# A target's parent key: whether it has a parent, and the parent path (its own path when it has none,
# so that rows without a parent spread over all partitions).
# Both are never null, so joins on them infer no null filter that Spark would push below the
# node dedupe (which would give that branch an exchange of its own instead of a reused one).
PARENT_KEY = ["_has_parent", "_parent"]
# Size of the table that marks paths with differing copies, as a power of two: 2 MB of bits, small enough to broadcast.
CONTESTED_BITS = 24


def extract_nodes(extract: DataFrame) -> DataFrame:
    """One whole row per distinct non-null path, across all filters and extractions.

    Of the rows sharing a path, the survivor is the least by the other 20 node
    columns in projection order (ascending, nulls first).  No other filter runs
    first, so the survivor may be a row that later filters drop.
    """
    cols = extract.select(*NODE_COLUMNS).filter(F.col(PATH).isNotNull())
    return first_by_order(cols, [PATH], NODE_COLUMNS[1:])


def contested_paths(rows: DataFrame) -> DataFrame:
    """(_word, _bits): bits set for the paths where it matters to the parts table which copy survives.

    There, a target has a copy that is none, or copies that are none differ in part id or code (compared
    as 64-bit hashes). The table has at most 2^CONTESTED_BITS bits whatever the input. Paths that share a
    bit with such a path are marked too.
    """
    same = F.xxhash64(F.coalesce(REF_ID, F.lit("")), F.col(REF_ID).isNull(), F.coalesce(CODE, F.lit("")), F.col(CODE).isNull())
    copies = rows.select(_path_number().alias("_path"), F.when(is_target(), F.lit(0)).otherwise(same).alias("_same"))
    differing = copies.groupBy("_path").agg(F.min("_same").alias("_lo"), F.max("_same").alias("_hi")).filter("_lo != _hi")
    word, bit = _word_and_bit(F.col("_path"))
    return differing.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))


def _path_number() -> Column:
    """40 bits of the path's hash."""
    return F.shiftrightunsigned(F.xxhash64(PATH), 24)


def _word_and_bit(number: Column) -> tuple[Column, Column]:
    slot = number.bitwiseAND(F.lit((1 << CONTESTED_BITS) - 1))
    return F.shiftright(slot, 6), slot.bitwiseAND(F.lit(63)).cast("int")


def without_unpublished(rows: DataFrame) -> DataFrame:
    """``rows`` of the extract, emptied of the columns that only targets publish where these can't matter.

    Targets are whole, and so are all copies of a path where these columns can decide which of them
    survives. Other rows keep their part id, code, discipline and parent type.
    """
    word, bit = _word_and_bit(_path_number())
    marked = rows.withColumn("_word", word).join(F.broadcast(contested_paths(rows)), "_word", "left")
    whole = is_target() | (F.coalesce(F.getbit("_bits", bit), F.lit(0)) == 1)
    published = set(NODE_COLUMNS) - {PATH, REF_ID, CODE, DISCIPLINE, PARENT_TYPE}
    return marked.select(*[F.when(whole, F.col(c)).alias(c) if c in published else F.col(c) for c in rows.columns])


def parts_nodes(extract: DataFrame, sep: str = PATH_SEP) -> DataFrame:
    """The rows of ``extract_nodes`` as the parts table needs them, siblings together in one partition.

    Targets are whole. Other nodes have their part id and code, but may lack the columns that only
    targets publish: these are shuffled only where they can decide which copy of a path survives.

    Equal paths have equal parents, so one shuffle serves both the choice among copies and the later
    join of each parent's code, which finds the PARENT_KEY columns here. One task sorts all children of
    a parent.
    """
    slim = without_unpublished(extract.select(*NODE_COLUMNS).filter(F.col(PATH).isNotNull()))
    return first_by_order(with_parent_key(slim, sep).repartition(*PARENT_KEY), [*PARENT_KEY, PATH], NODE_COLUMNS[1:])


def is_target(discipline: Column | None = None, parent_type: Column | None = None, ref_id: Column | None = None) -> Column:
    """Where a branch enters OCI/IND: own discipline OCI or IND, parent type set and neither, a real id.

    Comparisons are exact; a null parent type or id fails.  Only the row's own
    parent-type column is tested, never the parent's row.
    """
    d = discipline if discipline is not None else F.col(DISCIPLINE)
    p = parent_type if parent_type is not None else F.col(PARENT_TYPE)
    r = ref_id if ref_id is not None else F.col(REF_ID)
    kinds = list(TARGET_DISCIPLINES)
    return F.coalesce(
        d.isin(kinds) & ~p.isin(kinds) & (p != F.lit(EMPTY_PARENT_TYPE)) & (r != F.lit(PLACEHOLDER_REF_ID)),
        F.lit(False),
    )


def boundary_parts(nodes: DataFrame) -> DataFrame:
    """Target nodes: one filter over the nodes, no self-join."""
    return nodes.filter(is_target())


def oci_ind_class(discipline: Column | None = None, ext_ref: Column | None = None) -> Column:
    """Class tag: 0 OCI with an external reference under 10 characters, 1 OCI with 10 or more, 2 IND, else 3."""
    d = discipline if discipline is not None else F.col(DISCIPLINE)
    e = ext_ref if ext_ref is not None else F.col(EXT_REF)
    n = F.length(e)
    return (
        F.when((d == "OCI") & (n < 10), F.lit(0))
        .when((d == "OCI") & (n >= 10), F.lit(1))
        .when(d == "IND", F.lit(2))
        .otherwise(F.lit(3))
        .cast("int")
    )


def classify_parts(targets: DataFrame) -> DataFrame:
    """Targets with their integer class tag ``ociInd``."""
    return targets.select(PATH, DISCIPLINE, EXT_REF, oci_ind_class().alias("ociInd"))


def ancestor_segments(paths: DataFrame, path: str = PATH, sep: str = PATH_SEP, width: int = KEY_WIDTH) -> DataFrame:
    """One row per (distinct path, ancestor): distance 1 is the parent, the root is farthest.

    Trailing separators are removed first; empty segments are kept with key ''.
    A one-segment path, or '', gives no rows.
    """
    distinct_paths = paths.select(path).filter(F.col(path).isNotNull()).distinct()
    segs = segments(path, sep)
    ancestors = F.reverse(F.slice(segs, 1, F.size(segs) - 1))
    exploded = distinct_paths.select(F.col(path), F.posexplode(ancestors).alias("pos", "segment"))
    return exploded.select(
        F.col(path).alias(PATH),
        (F.col("pos") + 1).cast("int").alias("distance"),
        "segment",
        segment_key("segment", width).alias("ref_key"),
    )


def ref_code_lookup(nodes: DataFrame) -> DataFrame:
    """One row per non-null ref_id: the own code of its node with the smallest path, unvalidated."""
    return lookup_first(nodes).withColumnRenamed(PATH, "source_path")


def lookup_first(df: DataFrame, key: str = REF_ID, order_by: str = PATH, value: str = CODE) -> DataFrame:
    """One (key, order_by, value) row per non-null key: the row least by ``order_by``; rows are never multiplied."""
    best = F.min(F.struct(F.col(order_by), F.col(value))).alias("_best")
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(best).select(
        key, F.col(f"_best.{order_by}").alias(order_by), F.col(f"_best.{value}").alias(value)
    )


def ancestor_exists(ancestors: DataFrame, nodes: DataFrame, key: str = "ref_key") -> DataFrame:
    """Each ancestor row with ``has_node``: whether some node carries its key as ref_id."""
    ids = nodes.select(F.col(REF_ID).alias(key)).filter(F.col(key).isNotNull()).distinct().withColumn("has_node", F.lit(True))
    return ancestors.join(ids, key, "left").withColumn("has_node", F.coalesce(F.col("has_node"), F.lit(False)))


def paths_per_ancestor(nodes: DataFrame) -> DataFrame:
    """(ref_key, n_paths): on how many paths of ``nodes``, which has one row per path, each ancestor key stands."""
    keys = nodes.select(F.explode(F.array_distinct(ancestor_keys(PATH))).alias("ref_key"))
    return keys.groupBy("ref_key").agg(F.count(F.lit(1)).alias("n_paths"))


def ancestor_presence(nodes: DataFrame) -> DataFrame:
    """For each ancestor key named in a node path: is there a node with that ref_id, and on how many paths."""
    return ancestor_exists(paths_per_ancestor(nodes), nodes).select("ref_key", "has_node", "n_paths")


def parent_ancestors(parents: DataFrame, sep: str = PATH_SEP, width: int = KEY_WIDTH) -> DataFrame:
    """(parent key, distance, ref_key) for every segment of each distinct parent path, nearest first."""
    segs = F.split(F.col("_parent"), "\\" + sep if not sep.isalnum() else sep, -1)
    # The outer form infers no filter on the parent path, so nothing is pushed below the node
    # dedupe and every use of the nodes shares one exchange; rows without ancestors are dropped after.
    exploded = parents.select(
        *PARENT_KEY, F.posexplode_outer(F.when(F.col("_has_parent"), F.reverse(segs))).alias("pos", "segment")
    ).filter(F.col("pos").isNotNull())
    return exploded.select(
        *PARENT_KEY, (F.col("pos") + 1).cast("int").alias("distance"), segment_key("segment", width).alias("ref_key")
    )


def resolve_parent_paths(
    parents: DataFrame,
    lookup: DataFrame,
    on_missing: str = "stop",
    sep: str = PATH_SEP,
    width: int = KEY_WIDTH,
) -> DataFrame:
    """Decide the inherited code of each distinct parent key (``PARENT_KEY`` columns of ``parents``).

    Returns the parent key with value, distance and status for parents where
    some ancestor decides; parents without a deciding ancestor are absent.
    """
    if on_missing not in ("stop", "skip"):
        raise ValueError("on_missing must be 'stop' or 'skip'")
    ancestors = parent_ancestors(parents, sep, width)
    codes = lookup.select(F.col(REF_ID).alias("ref_key"), F.col(CODE).alias("_code"), F.lit(True).alias("_matched"))
    # Root ids sit on every path; adaptive execution splits the partitions that they fill.
    marked = ancestors.join(codes, "ref_key", "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    valid = matched & is_valid_code(F.col("_code"))
    deciding = valid | (~matched) if on_missing == "stop" else valid
    nearest = marked.filter(deciding).groupBy(*PARENT_KEY).agg(
        F.min(packed_decision(F.col("distance"), valid, F.col("_code"))).alias("_p")
    )
    return nearest.select(*PARENT_KEY, *decision_columns(F.col("_p")))


def packed_decision(distance: Column, valid: Column, code: Column) -> Column:
    """A deciding ancestor as one long, so that the nearest of several is a plain ``min``.

    It holds the distance, then a flag set for 'missing', then the two ASCII characters of a valid
    code. Spark hash-aggregates such a ``min`` (partially, before the shuffle) instead of sorting the
    exploded ancestors. A parent has one ancestor per distance.
    """
    return distance.cast("long") * F.lit(1 << 15) + F.when(
        valid, F.ascii(F.substring(code, 1, 1)) * 128 + F.ascii(F.substring(code, 2, 1))
    ).otherwise(F.lit(1 << 14))


def decision_columns(packed: Column) -> list[Column]:
    """The value, distance and status that a packed decision stands for."""
    found = F.shiftright(packed, 14).bitwiseAND(F.lit(1)) == 0
    chars = F.concat(F.char(F.shiftright(packed, 7).bitwiseAND(F.lit(127))), F.char(packed.bitwiseAND(F.lit(127))))
    return [
        F.when(found, normalize_code(chars)).otherwise(F.lit("0")).alias("value"),
        F.shiftright(packed, 15).cast("int").alias("distance"),
        F.when(found, F.lit(FOUND)).otherwise(F.lit(MISSING)).alias("status"),
    ]


def with_parent_key(nodes: DataFrame, sep: str = PATH_SEP) -> DataFrame:
    """``nodes`` with the PARENT_KEY columns of each path."""
    parent = parent_path(F.col(PATH), sep)
    return nodes.withColumn("_has_parent", parent.isNotNull()).withColumn("_parent", F.coalesce(parent, F.col(PATH), F.lit("")))


def inherit_from_ancestor(
    targets: DataFrame,
    nodes: DataFrame,
    on_missing: str = "stop",
    default: str = "0",
    lookup: DataFrame | None = None,
    sep: str = PATH_SEP,
    width: int = KEY_WIDTH,
) -> DataFrame:
    """Each target with ``value``, ``distance`` and ``status`` from its nearest deciding ancestor.

    An ancestor decides when its lookup code is valid ('found'), or, under
    ``on_missing='stop'``, when no node carries its id ('missing', value
    ``default``).  A target where nothing decides gets ``default``, a null
    distance and status 'none'.  The target's own code is never used.  Exactly
    one output row per target row.
    """
    lookup = lookup if lookup is not None else ref_code_lookup(nodes)
    with_parent = targets if set(PARENT_KEY) <= set(targets.columns) else with_parent_key(targets, sep)
    parents = with_parent.select(*PARENT_KEY).distinct()
    resolved = resolve_parent_paths(parents, lookup, on_missing, sep, width)
    out = with_parent.join(resolved, PARENT_KEY, "left").drop(*PARENT_KEY)
    return (
        out.withColumn("value", F.coalesce(F.col("value"), F.lit(default)))
        .withColumn("status", F.coalesce(F.col("status"), F.lit(NONE)))
    )


def node_code_validity(nodes: DataFrame) -> DataFrame:
    """Each node's own code with its validity flag."""
    return nodes.select(PATH, REF_ID, CODE, is_valid_code(CODE).alias("is_valid"))


def normalized_codes(nodes: DataFrame) -> DataFrame:
    """Each node's own code with its published form (all-digit codes lose leading zeros)."""
    return nodes.select(PATH, CODE, normalize_code(CODE).alias("code_normalized"))


def with_parent_path(nodes: DataFrame, sep: str = PATH_SEP) -> DataFrame:
    return nodes.withColumn("parent_path", parent_path(F.col(PATH), sep))


def _path_index(nodes: DataFrame, sep: str) -> DataFrame:
    """Nodes keyed by their path without trailing separators; one row per key (smallest stored path)."""
    keyed = nodes.select(strip_trailing_sep(PATH, sep).alias("parent_path"), F.col(PATH).alias("_parent_stored"), DISCIPLINE)
    return first_by_order(keyed, ["parent_path"], ["_parent_stored"])


def orphan_occurrences(nodes: DataFrame, sep: str = PATH_SEP) -> DataFrame:
    """Nodes whose parent path (exact, by path) has no node of its own."""
    children = with_parent_path(nodes.select(PATH), sep).filter(F.col("parent_path").isNotNull())
    existing = nodes.select(strip_trailing_sep(PATH, sep).alias("parent_path")).distinct()
    return children.join(existing, "parent_path", "left_anti").select(PATH, "parent_path")


def parent_type_mismatch(nodes: DataFrame, sep: str = PATH_SEP) -> DataFrame:
    """Nodes whose recorded parent type differs (null-safely) from their parent row's discipline."""
    children = with_parent_path(nodes.select(PATH, PARENT_TYPE), sep).filter(F.col("parent_path").isNotNull())
    parents = _path_index(nodes, sep).select("parent_path", F.col(DISCIPLINE).alias("parent_discipline"))
    joined = children.join(parents, "parent_path", "inner")
    return joined.filter(~F.col(PARENT_TYPE).eqNullSafe(F.col("parent_discipline"))).select(
        PATH, "parent_path", PARENT_TYPE, "parent_discipline"
    )


def path_prefixes(c: Column, sep: str = PATH_SEP) -> Column:
    """Every proper prefix of a stored path that ends right before a separator, as an array; '' is none."""
    parts = F.split(c, "\\" + sep if not sep.isalnum() else sep, -1)
    upper = F.slice(parts, 1, F.size(parts) - 1)
    prefixes = F.transform(upper, lambda _, i: F.array_join(F.slice(parts, F.lit(1), i + 1), sep))
    return F.filter(prefixes, lambda p: p != "")


def subtree_sizes(nodes: DataFrame, sep: str = PATH_SEP) -> DataFrame:
    """For each node with a non-empty path, the number of nodes below it at any depth.

    Each node emits its proper prefixes; the counts are aggregated per prefix
    (partially, before the shuffle, so a root on every path costs one row per map
    task) and joined to the nodes, which have one row per path.
    """
    real = nodes.select(PATH).filter(F.col(PATH) != "")
    below = (
        real.select(F.explode(F.array_distinct(path_prefixes(F.col(PATH), sep))).alias(PATH))
        .groupBy(PATH)
        .agg(F.count(F.lit(1)).alias("n_descendants"))
    )
    return real.join(below, PATH, "left").select(PATH, F.coalesce("n_descendants", F.lit(0)).cast("long").alias("n_descendants"))


def real_part_nodes(nodes: DataFrame) -> DataFrame:
    """Nodes with a real part id (not null, not the placeholder)."""
    return nodes.filter(F.col(REF_ID).isNotNull() & (F.col(REF_ID) != F.lit(PLACEHOLDER_REF_ID)))


def where_used(nodes: DataFrame, sep: str = PATH_SEP, width: int = KEY_WIDTH) -> DataFrame:
    """Per part id: occurrences and distinct top-level products (root keys)."""
    keyed = real_part_nodes(nodes).select(REF_ID, root_key(PATH, sep, width).alias("root_key"))
    per_root = keyed.groupBy(REF_ID, "root_key").agg(F.count(F.lit(1)).alias("n"))
    return per_root.groupBy(REF_ID).agg(
        F.sum("n").cast("long").alias("n_occurrences"), F.count(F.lit(1)).cast("long").alias("n_roots")
    )


def bom_quantity_rollup(nodes: DataFrame, sep: str = PATH_SEP, width: int = KEY_WIDTH) -> DataFrame:
    """Quantity of each part id under each top-level product."""
    keyed = real_part_nodes(nodes).select(root_key(PATH, sep, width).alias("root_key"), REF_ID)
    return keyed.groupBy("root_key", REF_ID).agg(F.count(F.lit(1)).cast("long").alias("quantity"))


def node_depths(nodes: DataFrame, sep: str = PATH_SEP, width: int = KEY_WIDTH) -> DataFrame:
    """Each node path with its root key and depth (segments after trailing separators are removed)."""
    return nodes.select(PATH, root_key(PATH, sep, width).alias("root_key"), depth(PATH, sep).cast("int").alias("depth"))
