"""Language-model scores from a subword lattice.

The vocabulary of an existing subword tokenizer gives the pieces. A word may be spelled by its
pieces in many ways; its probability is the sum over all of them, computed by a forward recursion
in log space. The vocabulary's own scores rank the pieces and give the first weights; the distinct
words of the training texts then re-weight them by how often each piece is expected in them.

A word of the training texts is also a piece of its own, weighted by its count less a discount.
The probability set free by the discounts goes to the spellings by subword pieces.

A text is drawn from one of a few kinds, its language for instance, each with its own word counts.
The kind of a scored text is not looked at: its probability is the sum over all kinds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomflow.llm.chunks import in_groups
from bomflow.session import fresh_work_dir

# Passes over the training words that re-weight the pieces.
ROUNDS = 3

# Probability kept for spelling any character by its UTF-8 bytes.
BYTE_MASS = 1e-3

# Taken from the count of every training word, for the spellings by pieces.
DISCOUNT = 0.75

# Kinds of text told apart: the most frequent ones, and one more for all the others.
KINDS = 7

# Words looked up without a join: the most frequent ones of the training texts.
FREQUENT = 50_000

# Texts whose words are counted and scored together; each distinct word's spellings are summed once.
GROUP_BYTES = 20_000_000

_START = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.frombuffer(bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256)), np.uint8)


def words_of(texts: pa.StringArray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """(text number, word) of every word: runs of characters other than ASCII white space, with A-Z in lower case."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.empty(0, np.uint8)
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(_FOLD[raw]))
    split = pc.split_pattern(plain, " ")
    words = pc.list_flatten(split)
    real = pc.greater(pc.binary_length(words), 0)
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    return text[real.to_numpy(zero_copy_only=False)], words.filter(real).dictionary_encode()


class Lattice:
    """Pieces with their natural-log weights."""

    def __init__(self, pieces: list[str], weights: np.ndarray):
        self.pieces, self.weights = pieces, weights
        self.longest = max(map(len, pieces))
        keys = np.array([self._key(p) for p in pieces], np.uint64)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        # The keys that share their first 20 bits lie together; a key is looked for from the first of them.
        first = (self._keys >> np.uint64(44)).astype(np.int64)
        self._first = np.searchsorted(first, np.arange(1 << 20)).astype(np.int32)
        count = np.bincount(first, minlength=1 << 20)
        self._seen, self._most = count > 0, int(count.max())

    @staticmethod
    def _key(piece: str) -> int:
        key = 0
        for c in piece:
            key = (key + ord(c) + 1) * int(_BASE) % (1 << 64)
        return key

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The piece of each key, or -1."""
        found = np.full(keys.shape, -1, np.int64)
        flat = keys.ravel()
        maybe = np.flatnonzero(self._seen[flat >> np.uint64(44)])
        some = flat[maybe]
        at = self._first[some >> np.uint64(44)]
        for _ in range(self._most - 1):
            at = np.minimum(at + (self._keys[at] < some), len(self._keys) - 1)
        found.ravel()[maybe] = np.where(self._keys[at] == some, self._order[at], -1)
        return found

    def _tables(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row numbers, code points [row, position]) of words of equal length, each with the mark of a word's start."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(sizes[order])) + 1, [len(words)]])
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            size = int(sizes[order[lo]]) + 1
            step = max(1, 200_000 // size)
            for a in range(lo, hi, step):
                rows = order[a : min(hi, a + step)]
                text = "".join([_START + words[i] for i in rows])
                yield rows, np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, size)

    def _edges(self, chars: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each length 1, 2, ...: (piece, weight) of the lattice's edges by their first position."""
        out, size = [], chars.shape[1]
        key, codes = np.zeros(chars.shape, np.uint64), chars.astype(np.uint64) + np.uint64(1)
        for length in range(1, min(self.longest, size) + 1):
            key = (key[:, : size - length + 1] + codes[:, length - 1 :]) * _BASE
            piece = self._find(key)
            weight = np.where(piece >= 0, self.weights[piece], -np.inf)
            if length == 1:
                n_bytes = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
                weight = np.logaddexp(weight, n_bytes * np.log(BYTE_MASS / 256))
            out.append((piece, weight))
        return out

    @staticmethod
    def _sum(terms: list[np.ndarray]) -> np.ndarray:
        """Log of the sum of exponentials; the first term is finite."""
        if len(terms) == 1:
            return terms[0]
        stack = np.stack(terms)
        top = stack.max(0)
        return top + np.log(np.exp(stack - top).sum(0))

    def _forward(self, edges: list[tuple[np.ndarray, np.ndarray]], shape: tuple[int, int]) -> np.ndarray:
        ahead = np.zeros((shape[1] + 1, shape[0]))
        for end in range(1, shape[1] + 1):
            ahead[end] = self._sum([ahead[end - k - 1] + edges[k][1][:, end - k - 1] for k in range(min(end, len(edges)))])
        return ahead

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Natural log of each word's probability, over all its segmentations."""
        out = np.zeros(len(words))
        for rows, chars in self._tables(words):
            out[rows] = self._forward(self._edges(chars), chars.shape)[-1]
        return out

    def expected_pieces(self, words: list[str]) -> np.ndarray:
        """How often each piece is expected in the words."""
        total = np.zeros(len(self.pieces))
        for rows, chars in self._tables(words):
            edges, size = self._edges(chars), chars.shape[1]
            ahead = self._forward(edges, chars.shape)
            back = np.zeros_like(ahead)
            for at in range(size - 1, -1, -1):
                back[at] = self._sum([back[at + k + 1] + edges[k][1][:, at] for k in range(min(size - at, len(edges)))])
            for k, (piece, _) in enumerate(edges):
                row, at = np.nonzero(piece >= 0)
                p = piece[row, at]
                share = np.exp(ahead[at, row] + self.weights[p] + back[at + k + 1, row] - ahead[-1, row])
                total += np.bincount(p, share, len(total))
        return total

    def reweighted(self, expected: np.ndarray) -> Lattice:
        """The lattice with weights in proportion to expected counts; a piece never seen keeps a little."""
        mass = expected + 0.01
        return Lattice(self.pieces, np.log(mass / mass.sum() * (1 - BYTE_MASS)))


def vocabulary_lattice(vocabulary: str) -> Lattice:
    """The pieces of a sentencepiece model file, weighted by their rank among its scores."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    rank = np.argsort(np.argsort([-model.get_score(i) for i in ids], kind="stable"), kind="stable")
    mass = 1 / (rank + 10.0)
    return Lattice([model.id_to_piece(i) for i in ids], np.log(mass / mass.sum() * (1 - BYTE_MASS)))


def word_counts(texts: DataFrame, kinds: int) -> DataFrame:
    """(word, c, by_kind) of every word in (text, kind): its count, and an array of its count in each kind."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for group in in_groups(batch.column(0), GROUP_BYTES):
                text, words = words_of(group)
                kind = batch.column(1).slice(start, len(group)).to_numpy()[text]
                pair, n = np.unique(words.indices.to_numpy() * np.int64(kinds) + kind, return_counts=True)
                word = words.dictionary.take(pa.array(pair // kinds))
                yield pa.RecordBatch.from_arrays([word, pa.array(pair % kinds), pa.array(n, pa.int64())], ["word", "kind", "c"])
                start += len(group)

    counted = texts.mapInArrow(count, "word string, kind bigint, c bigint").groupBy("word")
    each = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("c"))), F.lit(0)) for k in range(kinds)]
    return counted.agg(F.sum("c").alias("c"), F.array(*each).alias("by_kind"))


def train_lattice(words: DataFrame, vocabulary: str, rounds: int = ROUNDS) -> Lattice:
    """Weight the vocabulary's pieces by all of ``words``, a table of one column. Only one number per piece comes back to the driver."""
    lattice = vocabulary_lattice(vocabulary)
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], lattice: Lattice = lattice) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(lattice.pieces))
            for batch in batches:
                total += lattice.expected_pieces(batch.column(0).to_pylist())
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["piece", "n"])

        sums = words.mapInArrow(expect, "piece bigint, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
        expected = np.zeros(len(lattice.pieces))
        expected[[r.piece for r in sums]] = [r.n for r in sums]
        lattice = lattice.reweighted(expected)
    return lattice


def score_texts(
    docs: DataFrame, training: Column, vocabulary: str, doc_id: str = "doc_id", text: str = "text", kind: str | None = None
) -> DataFrame:
    """Score every whole text by a model of the rows for which ``training`` holds.

    Returns per row of ``docs``: doc_id, held_out (not a training row), n_tokens (words and one
    end), n_known (tokens that the training texts have), train_tokens, base_score (log10
    probability by smoothed word frequencies) and score (log10 probability by the model). A null
    text is ''; its only token is the end. Rows that repeat an id are scored each for itself.
    ``kind`` names a column that tells the kinds of training texts apart; null is a kind too.
    Without training rows the pieces keep the vocabulary's weights. ``vocabulary`` is read on the driver.
    """
    spark = docs.sparkSession
    learns = F.coalesce(training, F.lit(False))
    texts = docs.filter(learns).select(F.col(text).alias("text"), (F.col(kind) if kind else F.lit("")).cast("string").alias("kind"))
    sizes = texts.groupBy("kind").count().orderBy(F.desc("count"), "kind").limit(KINDS).collect()
    ends = texts.count()
    number = F.lit(len(sizes))
    for k, r in enumerate(sizes):
        number = F.when(F.col("kind").eqNullSafe(F.lit(r.kind)), k).otherwise(number)
    kinds = len(sizes) + 1
    share = np.array([r["count"] for r in sizes] + [ends - sum(r["count"] for r in sizes)]) + 0.5
    share = np.log10(share / share.sum())

    folder = fresh_work_dir(spark, "word-counts")
    word_counts(texts.select("text", number.cast("long").alias("kind")), kinds).write.parquet(folder)
    counts = spark.read.parquet(folder)
    of_kind = [F.col("by_kind")[k] for k in range(kinds)]
    found = counts.agg(
        F.sum("c"), F.count("word"), *[F.sum(c) for c in of_kind], *[F.count(F.when(c > 0, 1)) for c in of_kind]
    ).first()
    words, distinct = found[0] or 0, found[1]
    n = words + ends
    below = float(n + 0.5 * (distinct + (ends > 0) + 1))
    end = (ends + 0.5) / (n + 1)
    # A word's probability: its discounted share of the kind's words, then of all words, then its spelling.
    spelled = DISCOUNT * distinct / words if words else 1.0
    in_kind = np.array([max(x or 0, 1) for x in found[2 : 2 + kinds]], float)
    free = np.array([DISCOUNT * d / w if d else 1.0 for d, w in zip(found[2 + kinds :], in_kind, strict=True)])
    lattice = train_lattice(counts.select("word"), vocabulary)
    frequent: dict[str, int] = {}
    table = [[0] * (kinds + 1)]
    for r in counts.orderBy(F.desc("c"), "word").limit(FREQUENT).collect():
        frequent[r.word] = len(table)
        table.append([r.c, *r.by_kind])
    seen = np.array(table)
    end_base = float(np.log10((ends + 0.5) / below))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            start = 0
            for group in in_groups(batch.column(2), GROUP_BYTES):
                m = len(group)
                at, coded = words_of(group)
                names, code = coded.dictionary.to_pylist(), coded.indices.to_numpy()
                c = seen[np.fromiter((frequent.get(w, 0) for w in names), np.int64, len(names))]
                known = c[:, 0] > 0
                spelling = lattice.log_probabilities(names) / np.log(10)
                overall = np.maximum(c[:, 0] - DISCOUNT, 0) / max(words, 1) + spelled * 10**spelling
                own = np.maximum(c[:, 1:] - DISCOUNT, 0) / in_kind + free * overall[:, None]
                own = np.log10(np.where(known[:, None], own, 1))
                base = np.where(known, np.log10((c[:, 0] + 0.5) / below), 0)
                size = np.bincount(at, minlength=m)
                total = lambda values: np.bincount(at, values[code], m)
                by_kind = np.stack([total(own[:, k]) for k in range(kinds)], 1) + share + (size * np.log10(1 - end) + np.log10(end))[:, None]
                rare = ~known[code]
                bounds = np.concatenate([[0], np.cumsum(np.bincount(at[rare], minlength=m))])
                rare = code[rare]
                pairs = pa.StructArray.from_arrays([coded.dictionary.take(pa.array(rare)), pa.array(spelling[rare])], ["word", "spelling"])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + m)),
                        batch.column(0).slice(start, m),
                        batch.column(1).slice(start, m),
                        pa.array(size + 1),
                        pa.array(total(known.astype(float)).astype(np.int64) + (ends > 0)),
                        pa.array(total(base) + end_base),
                        pa.array(list(by_kind), pa.list_(pa.float64())),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pairs),
                    ],
                    ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "by_kind", "rare"],
                )
                row, start = row + m, start + m

    schema = (
        "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, "
        "by_kind array<double>, rare array<struct<word:string,spelling:double>>"
    )
    rows = docs.select(F.col(doc_id).cast("long"), ~learns, F.col(text)).mapInArrow(score, schema)
    folder = fresh_work_dir(spark, "text-scores")
    rows.write.parquet(folder)
    scored = spark.read.parquet(folder)

    # Words beyond the frequent ones are looked up in the whole table.
    rare = scored.select("row", F.inline("rare")).join(counts, "word", "left")
    c = F.coalesce("c", F.lit(0))
    overall = F.greatest(c - DISCOUNT, F.lit(0.0)) / max(words, 1) + spelled * F.pow(F.lit(10.0), "spelling")
    more = []
    for k in range(kinds):
        seen_here = F.greatest(F.coalesce(of_kind[k], F.lit(0)) - DISCOUNT, F.lit(0.0)) / float(in_kind[k])
        # A long unknown word's probability may be too small for a double; its logarithm is not.
        unknown = F.col("spelling") + float(np.log10(spelled * free[k]))
        more.append(F.sum(F.when(c > 0, F.log10(seen_here + float(free[k]) * overall)).otherwise(unknown)))
    rare = rare.groupBy("row").agg(
        F.count(F.when(c > 0, 1)).alias("more_known"),
        F.sum(F.log10((c + 0.5) / below)).alias("more_base"),
        F.array(*more).alias("more"),
    )
    by_kind = F.when(F.col("more").isNull(), F.col("by_kind")).otherwise(F.zip_with("by_kind", "more", lambda a, b: a + b))
    top = F.array_max("each")
    both = scored.drop("rare").join(rare, "row", "left").withColumn("each", by_kind)
    return both.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (top + F.log10(F.aggregate("each", F.lit(0.0), lambda sum, x: sum + F.pow(F.lit(10.0), x - top)))).alias("score"),
    )
