"""Approximate nearest neighbours by a hierarchical navigable small-world graph per shard.

Distinct vectors are dealt over shards by a hash. Each shard's graph has layers: all vectors at the
bottom, and on each layer above a random sixteenth of those below. On every layer a vector is
linked to near neighbours in different directions, kept in one flat array per layer. A search goes
down the layers towards the query and then widens to a beam on the bottom one; the results of all
shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomflow.session import fresh_work_dir

# Vectors and queries handled together in one task.
SHARD_ROWS = 8_192
QUERY_ROWS = 20_000

LINKS = 16
CANDIDATES = 48
BEAM = 128
LAYER_SHARE = 16


def _nearest(x: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest other rows of each row, nearest first."""
    squares, out = (x * x).sum(1), []
    for a in range(0, len(x), 512):
        far = squares - 2 * x[a : a + 512] @ x.T
        far[np.arange(far.shape[0]), np.arange(a, a + far.shape[0])] = np.inf
        near = np.argpartition(far, count - 1, axis=1)[:, :count]
        out.append(np.take_along_axis(near, np.argsort(np.take_along_axis(far, near, 1), axis=1), 1))
    return np.concatenate(out)


def link_layer(x: np.ndarray) -> np.ndarray:
    """Neighbours [row, 2 * LINKS] of a layer, padded with -1.

    Of its nearest candidates a row is linked to those nearer to it than to any neighbour it has
    already; each link also leads back, as far as there is room.
    """
    n = len(x)
    links = np.full((n, 2 * LINKS), -1, np.int32)
    if n < 2:
        return links
    near = _nearest(x, min(CANDIDATES, n - 1))
    filled = np.zeros(n, np.int64)
    for a in range(0, n, 256):
        rows = near[a : a + 256]
        other = x[rows]
        own = ((other - x[a : a + 256, None]) ** 2).sum(2)
        size = (other**2).sum(2)
        between = size[:, :, None] + size[:, None, :] - 2 * other @ other.transpose(0, 2, 1)
        chosen = np.zeros(rows.shape, bool)
        for k in range(rows.shape[1]):
            blocked = (chosen & (between[:, k] < own[:, k, None])).any(1)
            chosen[:, k] = ~blocked & (chosen.sum(1) < LINKS)
        row, k = np.nonzero(chosen)
        place = chosen.cumsum(1)[row, k] - 1
        links[a + row, place] = rows[row, k]
        filled[a : a + len(rows)] = chosen.sum(1)
    source, place = np.nonzero(links >= 0)
    target = links[source, place]
    order = np.lexsort((place, target))
    source, target = source[order], target[order]
    new = ~(links[target] == source[:, None]).any(1)
    source, target = source[new], target[new]
    at = filled[target] + np.arange(len(target)) - np.searchsorted(target, target)
    room = at < links.shape[1]
    links[target[room], at[room]] = source[room]
    return links


class Graph:
    """A shard's layers: layer k holds the vectors ``0 .. sizes[k]``, so upper layers are prefixes of lower ones."""

    def __init__(self, x: np.ndarray, layers: list[np.ndarray] | None = None):
        self.x = x
        if layers is None:
            sizes = [len(x)]
            while sizes[-1] > 4 * LAYER_SHARE:
                sizes.append(sizes[-1] // LAYER_SHARE)
            layers = [link_layer(x[:size]) for size in sizes]
        self.layers = layers

    def search(self, queries: np.ndarray, count: int) -> np.ndarray:
        """The rows of the ``count`` nearest vectors found for each query, padded with -1."""
        top = len(self.layers[-1])
        entry = np.tile(np.arange(top), (len(queries), 1))
        for layer in self.layers[:0:-1]:
            entry = self._beam(queries, entry, layer, BEAM // 4)
        found = self._beam(queries, entry, self.layers[0], max(BEAM, 2 * count))[:, :count]
        return np.pad(found, ((0, 0), (0, count - found.shape[1])), constant_values=-1)

    def _far(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.where(rows >= 0, ((self.x[rows] - queries[:, None]) ** 2).sum(2), np.inf)

    def _beam(self, queries: np.ndarray, entry: np.ndarray, links: np.ndarray, width: int) -> np.ndarray:
        """Follow the links from the entry rows, always from the nearest row not yet left, until a beam of ``width`` is done."""
        every = np.arange(len(queries))
        seen = np.zeros((len(queries), len(links) + 1), bool)
        seen[:, -1] = True
        seen[every[:, None], entry] = True
        beam = np.where(entry >= 0, entry, -1)
        far = self._far(queries, beam)
        done = beam < 0
        while True:
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            beam, far, done = (np.take_along_axis(v, order, 1) for v in (beam, far, done))
            live = np.flatnonzero(~done.all(1))
            if not live.size:
                return beam
            at = (~done[live]).argmax(1)
            done[live, at] = True
            new = np.full((len(queries), links.shape[1]), -1)
            new[live] = links[beam[live, at]]
            new[seen[every[:, None], new]] = -1
            seen[every[:, None], new] = True
            some = new >= 0
            distance = np.full(new.shape, np.inf)
            row, k = np.nonzero(some)
            distance[row, k] = ((self.x[new[row, k]] - queries[row]) ** 2).sum(1)
            beam = np.concatenate([beam, new], 1)
            far = np.concatenate([far, distance], 1)
            done = np.concatenate([done, ~some], 1)


def usable_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(id, vector) of the rows whose vector is not null, empty or zero and has finite components only."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.filter(v.isNotNull() & finite & F.exists(v, lambda x: x != 0) & F.col("id").isNotNull())


def build_index(vectors: DataFrame, copies: int) -> DataFrame:
    """One row per shard of distinct vectors: shard, dimension, vectors, ids and layers.

    Equal vectors are indexed once, with the ``copies`` smallest of their ids.
    """
    by_vector = Window.partitionBy("vector").orderBy("id")
    first = vectors.withColumn("place", F.row_number().over(by_vector)).filter(F.col("place") <= copies)
    distinct = first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    folder = fresh_work_dir(vectors.sparkSession, "distinct-vectors")
    distinct.write.parquet(folder)
    distinct = vectors.sparkSession.read.parquet(folder)
    shards = max(1, -(-distinct.count() // SHARD_ROWS))
    dealt = distinct.withColumn("dimension", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))

    def build(table: pa.Table) -> pa.Table:
        ids = table["ids"].to_pylist()
        order = np.random.default_rng(0).permutation(sorted(range(len(ids)), key=lambda i: ids[i]))
        x = np.array(table["vector"].to_pylist())[order]
        own = np.full((len(ids), copies), -1, np.int64)
        for row, i in enumerate(order):
            own[row, : len(ids[i])] = ids[i]
        layers = [layer.tobytes() for layer in Graph(x.astype(np.float32)).layers]
        one = {"shard": table["shard"][0].as_py(), "dimension": x.shape[1], "vectors": x.tobytes(), "ids": own.tobytes(), "layers": layers}
        return pa.Table.from_pylist([one], pa.schema([("shard", pa.int64()), ("dimension", pa.int32()), ("vectors", pa.binary()), ("ids", pa.binary()), ("layers", pa.list_(pa.binary()))]))

    return dealt.groupBy("shard", "dimension").applyInArrow(
        build, "shard bigint, dimension int, vectors binary, ids binary, layers array<binary>"
    )


def nearest_neighbours(rows: DataFrame, queries: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``queries`` holds: query_id, rank, vec_id and score.

    The score is the Euclidean distance in double precision; ties go to the smaller id. Rows whose
    vector is null, empty or zero, or has a null or non-finite component, take no part, nor do
    null ids. Vectors are compared with those of the same length. All vectors are indexed; the
    search is approximate (see BEAM). Rows that repeat an id with different vectors are all candidates.
    """
    spark = rows.sparkSession
    folder = fresh_work_dir(spark, "graph-index")
    build_index(usable_vectors(rows, vec_id, vector), k + 1).write.parquet(folder)
    index = spark.read.parquet(folder)
    asked = usable_vectors(rows.filter(queries), vec_id, vector).withColumn("dimension", F.size("vector"))
    parts = max(1, -(-asked.count() // QUERY_ROWS))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    # Every shard answers every query: the queries go to the shards in parts of bounded size.
    asked = asked.join(spark.read.parquet(folder).select("shard", "dimension"), "dimension")
    shards = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>")))

    def search(graphs: pa.Table, wanted: pa.Table) -> pa.Table:
        query, found, score = [], [], []
        for row in graphs.to_pylist():
            x = np.frombuffer(row["vectors"]).reshape(-1, row["dimension"])
            ids = np.frombuffer(row["ids"], np.int64).reshape(len(x), -1)
            graph = Graph(x.astype(np.float32), [np.frombuffer(v, np.int32).reshape(-1, 2 * LINKS) for v in row["layers"]])
            for batch in wanted.to_batches(256):
                q = np.array(batch["vector"].to_pylist())
                near = graph.search(q.astype(np.float32), k + 1)
                distance = np.sqrt(((x[near] - q[:, None]) ** 2).sum(2))
                for i, own in enumerate(batch["id"].to_pylist()):
                    pairs = {(d, int(v)) for d, r in zip(distance[i].tolist(), near[i], strict=True) if r >= 0 for v in ids[r] if v >= 0 and v != own}
                    for d, v in sorted(pairs)[:k]:
                        query.append(own)
                        found.append(v)
                        score.append(d)
        return pa.table([pa.array(query, pa.int64()), pa.array(found, pa.int64()), pa.array(score, pa.float64())], ["query_id", "vec_id", "score"])

    hits = shards.groupBy("shard", "dimension", "part").cogroup(asked.groupBy("shard", "dimension", "part")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return hits.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
