"""The part-id graph spelled out by occurrence paths.

Consecutive segments of a path give an edge between their keys; occurrences
sharing an id are merged into one vertex.  Connected components, transitive
closure and cycles are computed by iterating joins over edge tables.  Each
iteration is one Spark job whose work is proportional to the rows that changed
(semi-naive evaluation); the number of iterations is bounded by the graph's
diameter, which tree depth bounds for a bill of materials, not by its size.
Lineage is cut every iteration with ``checkpoint()`` into the session's shared
checkpoint folder, so a lost executor recomputes one step, not the whole loop.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomflow.functions.paths import segment_key, segments
from bomflow.schemas import KEY_WIDTH, PATH, PATH_SEP
from bomflow.session import checkpoint_dir, materialised


def path_keys(nodes: DataFrame, sep: str = PATH_SEP, width: int = KEY_WIDTH) -> DataFrame:
    """(path, keys array) for each distinct node path, after trailing separators are removed."""
    paths = nodes.select(PATH).filter(F.col(PATH).isNotNull()).distinct()
    return paths.select(PATH, F.transform(segments(PATH, sep), lambda s: segment_key(s, width)).alias("keys"))


def key_vertices(nodes: DataFrame, sep: str = PATH_SEP, width: int = KEY_WIDTH) -> DataFrame:
    """Every key of every node path."""
    return path_keys(nodes, sep, width).select(F.explode("keys").alias("ref_key")).distinct()


def key_edges(nodes: DataFrame, sep: str = PATH_SEP, width: int = KEY_WIDTH) -> DataFrame:
    """Distinct directed edges (src, dst) from each segment's key to the next one's."""
    keyed = path_keys(nodes, sep, width)
    pairs = F.arrays_zip(F.slice("keys", 1, F.greatest(F.size("keys") - 1, F.lit(0))), F.slice("keys", 2, 1 << 30))
    return keyed.select(F.explode(pairs).alias("e")).select(
        F.col("e.0").alias("src"), F.col("e.1").alias("dst")
    ).distinct()


def key_star_edges(nodes: DataFrame, sep: str = PATH_SEP, width: int = KEY_WIDTH) -> DataFrame:
    """Distinct undirected links (src, dst) from each path's first key to each of its other keys.

    All keys of one path are connected, so these links give the same connected
    components as the consecutive-segment edges, while a label crosses a whole
    path in one propagation round instead of one round per level.
    """
    keyed = path_keys(nodes, sep, width)
    return keyed.select(F.col("keys")[0].alias("src"), F.explode(F.slice("keys", 2, 1 << 30)).alias("dst")).distinct()


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(ref_key, component): the smallest key connected to each vertex, by min-label propagation."""
    undirected = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    undirected = _cut(undirected.filter(F.col("src") != F.col("dst")).distinct())
    # Start from the least neighbour (or self): one round done without a loop.
    first = undirected.groupBy(F.col("src").alias("ref_key")).agg(F.min("dst").alias("_m"))
    labels = vertices.join(first, "ref_key", "left").select(
        "ref_key", F.least(F.col("ref_key"), F.coalesce("_m", F.col("ref_key"))).alias("component")
    )
    labels = _cut(labels)
    return _spread_least(labels, undirected, "component", labels.filter(F.col("component") != F.col("ref_key")))


def _spread_least(labels: DataFrame, edges: DataFrame, label: str, changed: DataFrame | None = None) -> DataFrame:
    """``labels`` (ref_key, label) after every label spread along the directed edges, the smallest at each vertex.

    Vertices that no label reaches keep a null one. ``changed`` are the labels whose neighbours may
    not have them yet, all unless given.

    Each round, every vertex whose label dropped last round offers it to its
    neighbours; only vertices that improve are carried to the next round.
    """
    changed = changed if changed is not None else labels.filter(F.col(label).isNotNull())
    while True:
        offers = (
            changed.join(edges, changed["ref_key"] == edges["src"], "inner")
            .select(F.col("dst").alias("ref_key"), F.col(label).alias("_offer"))
            .groupBy("ref_key").agg(F.min("_offer").alias("_offer"))
        )
        improved = _cut(
            offers.join(labels, "ref_key", "inner")
            .filter(F.col(label).isNull() | (F.col("_offer") < F.col(label)))
            .select("ref_key", F.col("_offer").alias(label))
        )
        if improved.isEmpty():
            return labels
        labels = _cut(
            labels.join(improved.withColumnRenamed(label, "_new"), "ref_key", "left").select(
                "ref_key", F.coalesce("_new", label).alias(label)
            )
        )
        changed = improved


def transitive_closure(edges: DataFrame) -> DataFrame:
    """(ancestor_key, descendant_key, min_distance) for every pair joined by a directed walk.

    Breadth-first and semi-naive: round d extends only the pairs first reached in
    round d-1 by one edge, and keeps the pairs never reached before, so every
    pair gets its shortest distance the first time it appears.  Each round
    checkpoints just its new pairs; the pairs reached so far are the union of
    those checkpointed pieces, so lineage stays one level deep.
    """
    step = _cut(edges.select("src", "dst").distinct())
    frontier = _cut(step.select(F.col("src").alias("a"), F.col("dst").alias("c"), F.lit(1).alias("d")))
    reached = frontier
    for i in count(2):
        candidates = (
            frontier.join(step, frontier["c"] == step["src"], "inner")
            .select("a", F.col("dst").alias("c"))
            .distinct()
        )
        new = _cut(candidates.join(reached.select("a", "c"), ["a", "c"], "left_anti").withColumn("d", F.lit(i)))
        if new.isEmpty():
            break
        reached = reached.unionByName(new)
        frontier = new
    return reached.select(
        F.col("a").alias("ancestor_key"), F.col("c").alias("descendant_key"), F.col("d").cast("int").alias("min_distance")
    )


def cyclic_core(edges: DataFrame) -> DataFrame:
    """Edges that can lie on a cycle: repeatedly drop edges leaving a sink or entering a source."""
    core = _cut(edges.select("src", "dst").distinct())
    size = core.count()
    while True:
        has_out = core.select(F.col("src").alias("dst")).distinct()
        has_in = core.select(F.col("dst").alias("src")).distinct()
        trimmed = _cut(core.join(has_out, "dst", "left_semi").join(has_in, "src", "left_semi").select("src", "dst"))
        trimmed_size = trimmed.count()
        if trimmed_size == size:
            return trimmed
        core, size = trimmed, trimmed_size


def shortest_cycles(edges: DataFrame) -> DataFrame:
    """(ref_key, cycle_length) for each key that reaches itself, by its shortest cycle.

    The closure is only taken over the cyclic core, which is empty for a proper
    bill of materials, so the common case costs a few trimming rounds.
    """
    closure = transitive_closure(cyclic_core(edges))
    return closure.filter(F.col("ancestor_key") == F.col("descendant_key")).select(
        F.col("ancestor_key").alias("ref_key"), F.col("min_distance").alias("cycle_length")
    )


def key_loops(edges: DataFrame) -> DataFrame:
    """(ref_key, loop_key, n_keys, n_edges): the loops of keys that all reach each other, named by their smallest key.

    In each round every vertex of the cyclic core learns the smallest key that reaches it. The
    vertices that reach that key back, without leaving those that share it, form a loop with it. All
    loops that no smaller key leads to are found at once and taken out; the core shrinks accordingly.

    What one round hands to the next is written as a table: a checkpoint keeps the constraints that
    Spark infers for its columns, and these multiply with every round.
    """
    whole = core = materialised(cyclic_core(edges), "loop-edges")
    found = []
    while not core.isEmpty():
        vertices = core.select(F.col("src").alias("ref_key")).union(core.select("dst")).distinct()
        first = materialised(_spread_least(_cut(vertices.select("ref_key", F.col("ref_key").alias("first"))), core, "first"), "first-keys")
        ends = first.toDF("src", "_s"), first.toDF("dst", "_d")
        inner = core.join(ends[0], "src").join(ends[1], "dst").filter(F.col("_s") == F.col("_d"))
        back = _cut(inner.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        start = first.select("ref_key", F.when(F.col("ref_key") == F.col("first"), F.col("first")).alias("loop_key"))
        loop = materialised(_spread_least(_cut(start), back, "loop_key").filter("loop_key is not null"), "loops")
        found.append(loop)
        gone = loop.select("ref_key")
        left = core.join(gone.toDF("src"), "src", "left_anti").join(gone.toDF("dst"), "dst", "left_anti").select("src", "dst")
        core = cyclic_core(materialised(left, "loop-edges"))
    if not found:
        return whole.select(
            F.col("src").alias("ref_key"), F.col("dst").alias("loop_key"), F.lit(0).cast("long").alias("n_keys"), F.lit(0).cast("long").alias("n_edges")
        )
    members = _cut(reduce(DataFrame.unionByName, found))
    ends = members.toDF("src", "_s"), members.toDF("dst", "_d")
    inside = whole.join(ends[0], "src").join(ends[1], "dst").filter(F.col("_s") == F.col("_d"))
    # A key that merely lies between two loops is taken out as a loop without edges.
    n_edges = inside.groupBy(F.col("_s").alias("loop_key")).agg(F.count(F.lit(1)).alias("n_edges"))
    n_keys = members.groupBy("loop_key").agg(F.count(F.lit(1)).alias("n_keys"))
    return members.join(n_keys, "loop_key").join(n_edges, "loop_key").select("ref_key", "loop_key", "n_keys", "n_edges")
