"""A quality classifier: histogram gradient-boosted trees over statistics of whole documents.

The trees are grown from binned statistics of a bounded sample of labelled documents. They are
stored as flat arrays, level by level, so that numpy takes all rows of a batch down all trees together.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomflow.llm.chunks import in_groups

# Labelled rows used at most: those whose ids have the smallest hashes, so the sample is even.
SAMPLE_ROWS = 20_000

TREES, LEVELS, BINS, RATE, RIDGE = 80, 4, 64, 0.15, 1.0

_BYTES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",", b"!?", b"|", b"#$%&*+/<=>@\\^_`{}~", b"'\"()-:;[]"]
_CLASSES = np.zeros((len(_BYTES), 256))
for _row, _chars in zip(_CLASSES, _BYTES, strict=True):
    _row[list(_chars)] = 1


def statistics(text: str) -> list[float]:
    """What the classifier knows of a document; the empty text has statistics too."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    shares = _CLASSES @ np.bincount(raw, minlength=256) / max(1, len(raw))
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    return [
        *shares,
        np.log1p(len(raw)),
        np.log1p(len(words)),
        len(text) / n,
        len(set(words)) / n,
        len(set(words)) / n**0.7,
        sum(map(eq, words, words[1:])) / n,
        sum(map(eq, words, words[2:])) / n,
        len(set(lines)) / len(lines),
        n / len(lines),
        float((raw > 127).mean()) if len(raw) else 0.0,
    ]


class BoostedTrees:
    """Trees of ``LEVELS`` levels as arrays [tree, node]: node k has the children 2k+1 and 2k+2."""

    def __init__(self, edges: np.ndarray, feature: np.ndarray, cut: np.ndarray, value: np.ndarray, start: float):
        self.edges, self.feature, self.cut, self.value, self.start = edges, feature, cut, value, start

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total = np.full(len(x), self.start)
        if len(self.feature):
            node = np.zeros((len(self.feature), len(x)), np.int64)
            tree, row = np.arange(len(self.feature))[:, None], np.arange(len(x))
            for _ in range(LEVELS):
                node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.cut[tree, node])
            total += self.value[tree, node - (2**LEVELS - 1)].sum(0)
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Boost trees on the logistic loss. Without rows every score is 0.5; with one label only, near that label."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    inner = 2**LEVELS - 1
    if len(y) == 0 or y.min() == y.max():
        none = np.empty((0, inner))
        return BoostedTrees(none, none.astype(int), none, none, start)
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])], 1)
    width = x.shape[1]
    cell = binned + np.arange(width) * BINS
    margin = np.full(len(y), start)
    features, cuts, values = [], [], []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(LEVELS):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * BINS) + cell).ravel()
            shape = (count, width, BINS)
            sums = [np.bincount(at, np.repeat(w, width), count * width * BINS).reshape(shape).cumsum(2) for w in (slope, bend)]
            whole = [s[:, :1, -1:] for s in sums]
            worth = lambda g, h: g**2 / (h + RIDGE)
            gain = worth(*sums) + worth(whole[0] - sums[0], whole[1] - sums[1]) - worth(*whole)
            gain[..., -1] = 0
            best = gain.reshape(count, -1).argmax(1)
            useful = gain.reshape(count, -1)[np.arange(count), best] > 1e-6
            f, b = best // BINS, best % BINS
            feature[first : first + count] = f
            cut[first : first + count] = np.where(useful, edges[np.minimum(b, BINS - 2), f], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > cut[node])
        leaf = node - inner
        value = RATE * np.bincount(leaf, slope, 2**LEVELS) / (np.bincount(leaf, bend, 2**LEVELS) + RIDGE)
        margin += value[leaf]
        features.append(feature)
        cuts.append(cut)
        values.append(value)
    return BoostedTrees(edges, np.stack(features), np.stack(cuts), np.stack(values), start)


def text_statistics(text: Column) -> Column:
    """``statistics`` of a text column, null as ''."""

    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([statistics(t) for g in in_groups(texts) for t in g.to_pylist()], pa.list_(pa.float64()))

    return measure(text)


def train_quality(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", rows: int = SAMPLE_ROWS
) -> BoostedTrees:
    """Fit the classifier to at most ``rows`` labelled documents. Rows whose label is null are left out."""
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("y")).filter("y is not null and id is not null")
    sample = known.orderBy(F.xxhash64("id"), "id", "y").limit(rows)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    found = texts.join(F.broadcast(sample), "id").select("id", "y", text_statistics("text").alias("x")).collect()
    found.sort(key=lambda r: (r.id, r.y, r.x))
    width = len(statistics(""))
    return fit_trees(np.array([r.x for r in found]).reshape(-1, width), np.array([r.y for r in found]))


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """The probability, from 0 to 1, that a whole text would be labelled 1. A null text scores as ''."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [np.array([statistics(t) for t in g.to_pylist()]) for g in in_groups(texts)]
            yield pa.array(np.concatenate([model.score(x) for x in parts]) if parts else np.empty(0))

    return score(text)
