"""Group the spelling variants of a corpus's words by reduced-alphabet generation.

The letters are hashed to a few symbols, which turns the vocabulary into reduced words. From every
word the full one-edit neighbourhood of its reduced form is generated and joined with the reduced
vocabulary: if two words differ by one edit, so do their reduced forms, unless these are equal. The
words met so are verified on their original letters. A neighbourhood has a few hundred members
whatever the letters are, and no two words are compared that don't meet in one.

Reduced words are held as polynomial hashes, from which those of all neighbours follow without
spelling them out. Most neighbours are no word at all: a bitmap of fixed size, made of the whole
vocabulary, sorts them out before anything is shuffled.

Every join asks for a sort-merge join. The vocabulary's files are small, so Spark would broadcast it
otherwise; on the driver, though, its words take up to a hundred times the files' size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomflow.llm.words import coded_words
from bomflow.session import materialised

SYMBOLS = 16

# The bitmap has 2**26 bits (8 MB), whatever the vocabulary's size.
_BITMAP_BITS = 26

_BASE = 0x9E3779B97F4A7C15
_UNBASE = np.uint64(pow(_BASE, -1, 1 << 64))
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, SYMBOLS, np.uint64)

# Cells of the largest table of neighbours built at once.
_CELLS = 1 << 21


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over whole texts: longest runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, code, _ in coded_words(batch.column(0), latin=True):
                yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(code, minlength=len(words)))], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words' rows and their letters' values, for all words of one length at a time."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for size in np.unique(sizes[sizes > 0]):
        chosen = np.flatnonzero(sizes == size)
        step = max(1, _CELLS // int(2 * (size + 1) * SYMBOLS))
        for a in range(0, len(chosen), step):
            rows = chosen[a : a + step]
            letters = np.frombuffer("".join([words[i] for i in rows]).encode("utf-32-le"), "<u4").reshape(-1, size)
            yield rows, _VALUES[(letters * np.uint32(2654435761)) >> np.uint32(16) & np.uint32(SYMBOLS - 1)]


def _powers(n: int) -> np.ndarray:
    steps = np.full(n + 1, _BASE, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def reduced_codes(words: list[str]) -> np.ndarray:
    """The hash of each word's reduced form."""
    out = np.zeros(len(words), np.uint64)
    for rows, values in _by_length(words):
        out[rows] = (values * _powers(values.shape[1] - 1)).sum(1, dtype=np.uint64)
    return out


def neighbour_codes(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words' rows and, per row, the hashes of its reduced form and of all its one-edit neighbours; some repeat."""
    for rows, values in _by_length(words):
        size = values.shape[1]
        powers = _powers(size)
        terms = values * powers[:-1]
        upto = np.concatenate([np.zeros((len(rows), 1), np.uint64), np.cumsum(terms, 1, dtype=np.uint64)], 1)
        whole = upto[:, -1:]
        after = whole - upto
        without = upto[:, :-1] + after[:, 1:] * _UNBASE
        replaced = (whole - terms)[:, :, None] + powers[:-1, None] * _VALUES
        inserted = (upto + after * np.uint64(_BASE))[:, :, None] + powers[:, None] * _VALUES
        parts = [whole, without, replaced.reshape(len(rows), -1), inserted.reshape(len(rows), -1)]
        yield rows, np.concatenate(parts, 1)


def _place(codes: np.ndarray) -> np.ndarray:
    return ((codes ^ (codes >> np.uint64(31))) * np.uint64(_BASE)) >> np.uint64(64 - _BITMAP_BITS)


def vocabulary_bitmap(coded: DataFrame) -> np.ndarray:
    """A bit for every place that some code in ``coded`` falls on, as bytes."""

    @F.arrow_udf("bigint")
    def place(codes: pa.Array) -> pa.Array:
        return pa.array(_place(codes.to_numpy(zero_copy_only=False).view(np.uint64)).astype(np.int64))

    at = coded.select(place("code").alias("at"))
    cells = at.groupBy(F.shiftright("at", 6).alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (_BITMAP_BITS - 6), np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap.view(np.uint8)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every ordered pair of ``words`` (word, n) that differ by one inserted, deleted or replaced letter."""
    spark = words.sparkSession

    @F.arrow_udf("bigint")
    def code(column: pa.Array) -> pa.Array:
        return pa.array(reduced_codes(column.to_pylist()).view(np.int64))

    coded = materialised(words.select(code("word").alias("code"), "word", "n"), "reduced-words")
    held = spark.sparkContext.broadcast(vocabulary_bitmap(coded))

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = held.value
        for batch in batches:
            for rows, codes in neighbour_codes(batch.column(0).to_pylist()):
                at = _place(codes)
                row, column = np.nonzero(bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1)
                met = np.unique(np.stack([rows[row].astype(np.uint64), codes[row, column]]), axis=1)
                found = batch.take(pa.array(met[0].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([*found.columns, pa.array(met[1].view(np.int64))], ["word", "n", "code"])

    neighbours = words.mapInArrow(generate, "word string, n bigint, code bigint")
    vocabulary = coded.select("code", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return neighbours.join(vocabulary.hint("merge"), "code").filter(F.levenshtein("word", "near", 1) == 1).drop("code")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the word that following the forms ends at.

    Every round doubles the steps taken, so long chains need few rounds.
    """
    steps = materialised(forms.select("word", F.coalesce("form", "word").alias("root")), "forms")
    while True:
        ahead = steps.filter("word != root").toDF("root", "next")
        further = materialised(
            steps.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms"
        )
        steps = further.select("word", "root")
        if further.filter("moved").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """The corpus's words with the usual form of each: word, form, root, n, n_near and form_n.

    Words have ``least_letters`` or more letters and occur ``least_count`` times or more (``n``).
    ``n_near`` counts the words that differ by one letter inserted, deleted or replaced. The most
    frequent of them (of equals the first in code-point order) is the word's ``form`` if it is at
    least ``ratio`` times as frequent (``form_n``), otherwise null. ``root`` is where following the
    forms ends, the word itself if it has none. ``ratio`` is 2 or more, so forms never lead back.

    Null and empty texts have no words; other columns are not read. Without words there are no rows.
    """
    words = materialised(word_counts(docs, text).filter((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    )
    usual = -F.col("best.rank") >= ratio * F.col("n")
    known = words.join(best.hint("merge"), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.rank")).alias("form_n"),
    )
    known = materialised(known, "usual-forms")
    return known.join(last_forms(known).hint("merge"), "word").select("word", "form", "root", "n", "n_near", "form_n")
