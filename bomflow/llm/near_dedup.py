"""Near-duplicate groups by a chosen-path similarity join over word shingles.

Each document is branched down several independent trees: at every level of a tree, documents go
to the child named by one of their minwise tokens, so similar documents tend to stay together.
Small nodes are compared exhaustively, larger ones branch again, and the trees are repeated until
a pair at the threshold is missed with a probability below the target. A tree is held as a sorted
table of paths, in which every node is a run of neighbouring rows, so a node of any size is spread
over as many tasks as it needs. Candidate links are confirmed on the full shingle sets.

Documents with the same shingle set take part once. The first links are chosen by estimates, at
most one for every row of a node, so that they grow with the rows and not with their pairs.

Once they are confirmed, most groups hold together. What is left are pairs that may be similar but
lie in different groups. They are never listed: every row that has such a pair in a node goes there
with its full shingle set, which is compared with all others inside the task, and only links that
join two groups come back. Large nodes are cut into blocks, and every two blocks meet in a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomflow.llm.chunks import in_groups
from bomflow.session import fresh_work_dir, materialised

DEPTH = 8
FIRST_DEPTH = 3
SMALL_NODE = 64
SKETCH = 128

# A pair at the threshold is missed at most so often. The first trees are enough for nodes that end
# at the usual depth; rows of deeper ones take part in further trees.
MISSED = 0.005
USUAL_DEPTH = 4

# Sketches estimate a similarity with a standard error below 0.04; links are confirmed on full sets.
MARGIN = 0.1

# Shingles of a block: full sets of about 8 MB.
BLOCK_SHINGLES = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.frombuffer(
    bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256)), np.uint8
)


def n_trees(threshold: float, depth: int = USUAL_DEPTH) -> int:
    """Trees needed so that a pair at the threshold shares a node of the given depth in one of them."""
    return max(1, math.ceil(math.log(MISSED) / math.log(1 - threshold**depth)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``width`` words.

    Words are runs of characters other than blanks and ASCII control spaces, with A-Z in lower
    case. A text of fewer words has one shingle, all of it; a null or empty one has none.
    """
    for group in in_groups(texts, 4_000_000):
        bounds = np.frombuffer(group.buffers()[1], np.int32)[group.offset : group.offset + len(group) + 1]
        data = group.buffers()[2]
        raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.empty(0, np.uint8)
        plain = pa.StringArray.from_buffers(len(group), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(_FOLD[raw]))
        split = pc.split_pattern(plain, " ")
        words = pc.list_flatten(split)
        real = pc.greater(pc.binary_length(words), 0)
        doc = np.repeat(np.arange(len(group)), pc.list_value_length(split).to_numpy())[real.to_numpy(zero_copy_only=False)]
        coded = words.filter(real).dictionary_encode()
        names = coded.dictionary.to_numpy(zero_copy_only=False)
        hashes = pd.util.hash_array(names, categorize=False)[coded.indices.to_numpy()] if len(names) else np.empty(0, np.uint64)
        ends = np.cumsum(np.bincount(doc, minlength=len(group)))
        runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for j in range(width):
            runs = runs * _MIX + hashes[j : j + len(runs)]
        runs = _mixed(runs)
        start = 0
        for end in ends.tolist():
            if end - start >= width:
                yield np.unique(runs[start : end - width + 1])
            elif end > start:
                whole = np.zeros(1, np.uint64)
                for h in hashes[start:end]:
                    whole = whole * _MIX + h
                yield _mixed(whole + np.uint64(end - start))
            else:
                yield np.empty(0, np.uint64)
            start = end


def _minwise(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of several hash functions (its high 32 bits)."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(values), 2048):
        least = np.minimum(least, (values[a : a + 2048, None] * factors).min(0))
    return (least >> np.uint64(32)).astype(np.uint32)


def signatures(docs: DataFrame, doc_id: str, text: str, width: int, threshold: float) -> DataFrame:
    """(id, n, digest, paths, sketch): set size, set identity, the first trees' paths, and a sketch to estimate similarities.

    The sketch is long enough to hold the further trees' paths too.
    """
    trees = n_trees(threshold)
    size = max(SKETCH, (n_trees(threshold, DEPTH) - trees) * DEPTH)
    factors = np.random.default_rng(7).integers(0, 1 << 63, trees * DEPTH + size, np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, digest, paths, sketch = [], [], [], []
            for values in shingle_sets(batch.column(1), width):
                n.append(len(values))
                order = np.arange(1, len(values) + 1, dtype=np.uint64)
                digest.append(np.stack([values.sum(), _mixed(values * order).sum()]).astype("<u8").tobytes())
                least = _minwise(values, factors)
                paths.append(least[: trees * DEPTH].astype(np.uint8).tobytes())
                sketch.append(least[trees * DEPTH :].astype(np.uint8).tobytes())
            columns = [batch.column(0), pa.array(n, pa.int64()), *(pa.array(x, pa.binary()) for x in (digest, paths, sketch))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "digest", "paths", "sketch"])

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(sign, "id bigint, n bigint, digest binary, paths binary, sketch binary")


def _similar(sketch: np.ndarray, n: np.ndarray, one: np.ndarray, others: np.ndarray, threshold: float) -> np.ndarray:
    """Estimated similarities of rows (broadcast against each other); 0 where the set sizes alone rule a link out."""
    equal = np.count_nonzero(sketch[others] == sketch[one], axis=-1) / sketch.shape[1]
    sizes = np.minimum(n[others], n[one]) >= threshold * np.maximum(n[others], n[one])
    return np.where(sizes, (equal - 1 / 256) / (1 - 1 / 256), 0)


def exhaustive_links(near: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """First links of a small node from the similarities of all its pairs: the surest that hold its groups together."""
    a, b = np.nonzero(np.triu(near >= threshold - MARGIN, 1))
    order = np.argsort(-near[a, b], kind="stable")
    group, found = np.arange(len(near)), []
    for x, y in zip(a[order].tolist(), b[order].tolist(), strict=True):
        if group[x] != group[y]:
            found.append((x, y))
            group[group == group[y]] = group[x]
    return found


def leader_links(sketch: np.ndarray, n: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """First links of a node that branching did not divide: each row to the first leader that it resembles."""
    free, found = np.arange(len(n)), []
    while len(free) > 1:
        near = _similar(sketch, n, free[0], free[1:], threshold) >= threshold - MARGIN
        found.extend((int(free[0]), x) for x in free[1:][near].tolist())
        free = free[1:][~near]
    return found


def unsettled_rows(sketch: np.ndarray, n: np.ndarray, group: np.ndarray, threshold: float) -> np.ndarray:
    """Number the rows that may be similar to a row of another group, equally where such pairs connect them; -1 for all others."""
    _, index, sizes = np.unique(group, return_inverse=True, return_counts=True)
    order, label = np.lexsort([index, -sizes[index]]), np.full(len(n), -1)
    ordered = index[order]
    starts = np.concatenate([[0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1, [len(order)]])
    for start, end in zip(starts[1:-1].tolist(), starts[2:].tolist(), strict=True):
        before = order[:start]
        for row in order[start:end].tolist():
            met = before[_similar(sketch, n, row, before, threshold) >= threshold - MARGIN]
            if len(met):
                joined = np.unique(label[met])
                label[np.isin(label, joined[joined >= 0])] = row
                label[met] = label[row] = row
    return label


def tree_nodes(tree: np.ndarray, path: np.ndarray) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """The nodes (from, to, depth) in which rows sorted by tree and path end up together, and the runs that branched on below the usual depth.

    This is the trees' recursion over sorted runs. Rows that end up alone have no node.
    """
    ends: list[tuple[int, int, int]] = []
    deep: list[tuple[int, int]] = []
    if len(tree) < 2:
        return ends, deep
    same = np.cumprod(np.concatenate([(tree[1:] == tree[:-1])[:, None], path[1:] == path[:-1]], 1), 1).sum(1) - 1
    cuts = np.concatenate([[0], np.flatnonzero(same < FIRST_DEPTH) + 1, [len(tree)]])
    for k in np.flatnonzero(np.diff(cuts) > 1):
        nodes = [(int(cuts[k]), int(cuts[k + 1]), FIRST_DEPTH)]
        while nodes:
            lo, hi, depth = nodes.pop()
            if hi - lo <= SMALL_NODE or depth == DEPTH:
                ends.append((lo, hi, depth))
                continue
            if depth == USUAL_DEPTH:
                deep.append((lo, hi))
            inner = np.concatenate([[lo], np.flatnonzero(same[lo : hi - 1] <= depth) + lo + 1, [hi]])
            nodes.extend((int(a), int(b), depth + 1) for a, b in zip(inner[:-1], inner[1:], strict=True) if b - a > 1)
    return ends, deep


def _tree_rows(reps: DataFrame, trees: range, *columns: str) -> DataFrame:
    """Every row once per tree with its path there, in the order of the trees' nodes."""
    rows = reps.withColumn("tree", F.explode(F.sequence(F.lit(trees.start), F.lit(trees.stop - 1)))).select(
        "tree", F.substring(F.concat("paths", "sketch"), F.col("tree") * DEPTH + 1, F.lit(DEPTH)).alias("path"), "id", "n", "sketch", *columns
    )
    return rows.repartitionByRange("tree", "path", "id").sortWithinPartitions("tree", "path", "id")


def _columns(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """All rows of a partition as arrays, binary values as rows of bytes; without rows, no columns."""
    rows = [b for b in batches if b.num_rows]
    table = pa.Table.from_batches(rows).combine_chunks() if rows else pa.table({})
    flat = lambda c: np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(len(c), -1) if pa.types.is_binary(c.type) else c.to_numpy()
    return {name: flat(table[name]) for name in table.column_names}


def candidate_links(reps: DataFrame, trees: range, threshold: float) -> DataFrame:
    """Distinct pairs (a, b), a < b, of rows to link first, and (a, a) for rows of deep nodes."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (rows := _columns(batches)):
            return
        n, sketch, pairs = rows["n"], rows["sketch"], []
        nodes, deep = tree_nodes(rows["tree"], rows["path"])
        for lo, hi, _ in nodes:
            if hi - lo <= SMALL_NODE:
                each = np.arange(lo, hi)
                links = exhaustive_links(_similar(sketch, n, each[:, None], each, threshold), threshold)
            else:
                links = leader_links(sketch[lo:hi], n[lo:hi], threshold)
            pairs.extend((lo + a, lo + b) for a, b in links)
        pairs.extend((row, row) for lo, hi in deep for row in range(lo, hi))
        if pairs:
            ends = np.unique(np.sort(rows["id"][np.array(pairs)], 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return _tree_rows(reps, trees).mapInArrow(compare, "a bigint, b bigint").distinct()


def unsettled_units(reps: DataFrame, trees: range, threshold: float) -> DataFrame:
    """(unit, id, n, grp): rows to compare on their full sets, with all that may be similar to them in one unit.

    Rows that meet in several trees in the same company form one unit. Where the partitions cut a
    node, the rows on both sides form a unit, so that the node is compared whole.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (rows := _columns(batches)):
            return
        tree, path, ids, n, group, sketch = (rows[c] for c in ("tree", "path", "id", "n", "component_id", "sketch"))
        units, members, last = [], [], len(ids) - 1
        edge = {0: (0, 1), last: (last, last + 1)}
        for lo, hi, _ in tree_nodes(tree, path)[0]:
            edge |= {at: (lo, hi) for at in (0, last) if lo <= at < hi}
            if (group[lo:hi] != group[lo]).any():
                label = unsettled_rows(sketch[lo:hi], n[lo:hi], group[lo:hi], threshold)
                for one in np.unique(label[label >= 0]):
                    own = np.flatnonzero(label == one) + lo
                    units.append(np.full(len(own), _mixed(ids[own].astype(np.uint64)).sum()))
                    members.append(own)
        for at, (lo, hi) in edge.items():
            prefix = int.from_bytes(path[at, :FIRST_DEPTH].tobytes(), "big") << 8 | int(tree[at])
            units.append(np.full(hi - lo, _mixed(np.array([prefix], np.uint64))[0]))
            members.append(np.arange(lo, hi))
        own = np.concatenate(members)
        columns = [np.concatenate(units).view(np.int64), ids[own], n[own], group[own]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["unit", "id", "n", "grp"])

    return _tree_rows(reps, trees, "component_id").mapInArrow(choose, "unit bigint, id bigint, n bigint, grp bigint").distinct()


def unit_blocks(rows: DataFrame) -> DataFrame:
    """(unit, lo, hi, id, grp): the rows of ``unsettled_units`` in blocks lo and hi of their unit, which are to be compared.

    The rows of a unit's largest group are settled among themselves. Their blocks meet those of the
    other rows only, and units with a single group are left out.
    """
    sizes = rows.groupBy("unit", "grp").agg(F.sum("n").alias("n"))
    sizes = sizes.groupBy("unit").agg(F.max(F.struct("n", "grp")).alias("main"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"))
    blocks = lambda n: F.ceil(n / BLOCK_SHINGLES).cast("int")
    sizes = sizes.filter("groups > 1").select(
        "unit", F.col("main.grp").alias("main"), blocks(F.col("n") - F.col("main.n")).alias("others"), blocks(F.col("main.n")).alias("mains")
    )
    placed = rows.join(sizes, "unit").withColumn("is_main", F.col("grp") == F.col("main"))
    spread = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    block = F.when(F.col("is_main"), F.col("others") + spread(F.col("mains"))).otherwise(spread(F.col("others")))
    partners = F.sequence(F.lit(0), F.col("others") - 1 + F.when(F.col("is_main"), 0).otherwise(F.col("mains")))
    placed = placed.select("unit", "id", "grp", block.alias("block"), F.explode(partners).alias("other")).filter(
        # Rows of one block meet in the task that also has the first block of the largest group.
        "block != other"
    )
    return placed.select("unit", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"), "id", "grp")


def links_between_groups(sets: list[np.ndarray], group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Rows of different groups whose sets have a Jaccard similarity of ``percent`` or more; each link joins two groups."""
    n = np.fromiter(map(len, sets), np.int64, len(sets))
    names, index, sizes = np.unique(group, return_inverse=True, return_counts=True)
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts, held = np.cumsum(n) - n, np.zeros(shingle.max() + 1, np.int64)
    joined, found = np.arange(len(names)), []
    for row in np.flatnonzero(index != sizes.argmax()).tolist():
        own = shingle[starts[row] : starts[row] + n[row]]
        held[own] = 1
        both = np.add.reduceat(held[shingle], starts)
        held[own] = 0
        for other in np.flatnonzero((100 * both >= percent * (n + n[row] - both)) & (joined[index] != joined[index[row]])).tolist():
            if joined[index[other]] != joined[index[row]]:
                found.append((row, other))
                joined[joined == joined[index[other]]] = joined[index[row]]
    return found


def full_sets(docs: DataFrame, ids: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """(id, shingles) of the documents whose id is in ``ids``, written to the work folder."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([v.tobytes() for v in shingle_sets(batch.column(1), width)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["id", "shingles"])

    # The ids are written first, so that Spark knows their size: while they are few, the texts need no shuffle.
    chosen = materialised(ids.select("id").distinct(), "linked-ids")
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).join(chosen, "id", "left_semi")
    return materialised(rows.mapInArrow(sets, "id bigint, shingles binary"), "shingle-sets")


def confirmed_links(sets: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full shingle sets have a Jaccard similarity of at least ``threshold``."""

    @F.arrow_udf("bigint")
    def shared(left: pa.Array, right: pa.Array) -> pa.Array:
        read = lambda v: np.frombuffer(v, np.uint64)
        return pa.array(
            [len(np.intersect1d(read(x), read(y), True)) for x, y in zip(left.to_pylist(), right.to_pylist(), strict=True)], pa.int64()
        )

    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    size = (F.length("left") + F.length("right")) / 8
    both = both.select("a", "b", size.cast("long").alias("total"), shared("left", "right").alias("both"))
    percent = round(100 * threshold)
    return both.filter(F.col("both") * 100 >= (F.col("total") - F.col("both")) * percent).select("a", "b")


def joining_links(sets: DataFrame, blocks: DataFrame, threshold: float) -> DataFrame:
    """(a, b): confirmed links that join two groups, from comparing the full sets of every two blocks inside a task."""
    percent = round(100 * threshold)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> pa.RecordBatch:
            pairs = links_between_groups([np.frombuffer(s, np.uint64) for s in sets_], np.array(groups), percent) if len(ids) > 1 else []
            ends = np.array(ids)[np.array(pairs, np.int64).reshape(-1, 2)]
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

        key, ids, groups, sets_ = None, [0], [0], [b""]
        for batch in batches:
            for *at, row_id, group, values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != key:
                    yield links()
                    key, ids, groups, sets_ = at, [], [], []
                ids.append(row_id)
                groups.append(group)
                sets_.append(values)
        yield links()

    rows = blocks.join(sets, "id").select("unit", "lo", "hi", "id", "grp", "shingles")
    return rows.repartition("unit", "lo", "hi").sortWithinPartitions("unit", "lo", "hi").mapInArrow(compare, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every linked id: the smallest id that links lead to.

    Large-star and small-star steps in turn hang every id on a smaller one until nothing changes.
    """
    spark = links.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        folder = fresh_work_dir(spark, "links")
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    def mark(df: DataFrame) -> tuple:
        return tuple(df.select(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    before = None
    while (now := mark(edges)) != before:
        before = now
        ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = ways.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = kept(large.distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = kept(small.filter("a > b").unionByName(least.select("a", F.col("m").alias("b"))).distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))


def linked_ids(docs: DataFrame, reps: DataFrame, doc_id: str, text: str, width: int, threshold: float) -> DataFrame:
    """(id, component_id) of every id with a confirmed link."""
    usual, every = n_trees(threshold), n_trees(threshold, DEPTH)
    found = materialised(candidate_links(reps, range(usual), threshold), "candidate-links")
    deep = reps.join(found.filter("a = b").select(F.col("a").alias("id")), "id", "left_semi")
    further = candidate_links(deep, range(usual, every), threshold)
    tried = materialised(found.unionByName(further).distinct(), "distinct-links")
    # Every row with a pair that may be similar has a first link.
    ids = tried.select(F.explode(F.array("a", "b")).alias("id"))
    sets = full_sets(docs, ids, doc_id, text, width)
    linked = components(confirmed_links(sets, tried.filter("a < b"), threshold))
    groups = ids.distinct().join(linked, "id", "left").select("id", F.coalesce("component_id", "id").alias("component_id"))
    units = materialised(unsettled_units(reps.join(groups, "id"), range(every), threshold), "unsettled-rows")
    more = joining_links(sets, unit_blocks(units), threshold)
    return components(linked.toDF("a", "b").unionByName(more))


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Two documents are linked when the Jaccard similarity of their sets of ``width``-word shingles
    is at least ``threshold`` (compared in whole percent). ``component_id`` is the smallest id
    that links lead to; the row with that id is kept. Empty and null texts are linked with
    nothing. A null id joins the group of an equal text and is kept only without one. Ids are
    integers; rows that repeat an id count as one document with several texts. Other columns are
    not read. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = fresh_work_dir(spark, "signatures")
    signatures(docs, doc_id, text, width, threshold).write.parquet(folder)
    signed = spark.read.parquet(folder)
    reps = materialised(
        signed.filter("n > 0 and id is not null")
        .groupBy("digest", "n")
        .agg(F.min("id").alias("id"), F.min_by("paths", "id").alias("paths"), F.min_by("sketch", "id").alias("sketch")),
        "distinct-sets",
    )
    linked = linked_ids(docs, reps, doc_id, text, width, threshold)
    same = signed.filter("n > 0").groupBy("digest", "n").agg(F.min("id").alias("first"))
    same = same.join(linked, F.col("first") == F.col("id"), "left").select(
        "digest", "n", F.coalesce("component_id", "first").alias("component_id")
    )
    rows = signed.select("id", "digest", "n").join(same, ["digest", "n"], "left")
    component = F.coalesce("component_id", "id")
    return rows.select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
