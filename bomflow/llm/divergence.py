"""Audit how far the sources of a corpus differ in their words, by count-level bitmaps.

Within a context, such as a language, every group has a smoothed share for every term, which depends
on the term's count in the group alone. So a group is stored as bitmaps: for each count that occurs,
the set of term ids with that count. Two groups' joint cells, the terms with count i in one and j
in the other, are an AND and a popcount; each cell is multiplied by the difference of its two shares.
Terms that a group lacks are the complement of its other bitmaps. No pair of groups is ever joined
term by term.

Bitmaps are cut into blocks of 64 term ids. Ids follow the terms' frequency, so that the terms of a
block have few different counts. All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomflow.llm.words import coded_words
from bomflow.operators.relational import add_row_index
from bomflow.session import materialised

# Shares are in parts of a billion, with this much added to every count.
SHARE_UNIT = 1_000_000_000
SMOOTHING = 5

# Rows of a block that are compared with all its rows at once.
_SLAB = 256


def group_term_counts(docs: DataFrame, context: str, group: str, text: str) -> DataFrame:
    """(context, grp, term, n, docs): occurrences and documents of every term in every group.

    Each group also has one row with a null term, so that groups without terms are kept. A null
    context, group or text is ''.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch.select([0, 1])]).to_pandas()
            named = table.groupby(["context", "grp"], sort=False)
            codes, names = named.ngroup().to_numpy(), table.drop_duplicates()
            contexts, groups = (pa.array(names[c], pa.string()) for c in names.columns)
            nothing = pa.nulls(len(names), pa.string())
            zeros = pa.array(np.zeros(len(names), np.int64))
            fields = ["context", "grp", "term", "n", "docs"]
            yield pa.RecordBatch.from_arrays([contexts, groups, nothing, zeros, zeros], fields)
            for terms, code, row in coded_words(batch.column(2)):
                width = max(1, len(terms))
                each, times = np.unique(row * width + code, return_counts=True)
                cell, at = np.unique(codes[each // width] * width + each % width, return_inverse=True)
                n = np.bincount(at, times, len(cell)).astype(np.int64)
                held = np.bincount(at, minlength=len(cell))
                grp = pa.array(cell // width)
                yield pa.RecordBatch.from_arrays(
                    [contexts.take(grp), groups.take(grp), terms.take(pa.array(cell % width)), pa.array(n), pa.array(held)], fields
                )

    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(a) for c, a in ((context, "context"), (group, "grp"), (text, "text"))])
    found = rows.mapInArrow(count, "context string, grp string, term string, n bigint, docs bigint")
    return found.groupBy("context", "grp", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column | str, total: str, terms: str) -> Column:
    """1 + floor(SHARE_UNIT * (count + SMOOTHING) / (total + SMOOTHING * terms)), exactly, as a long."""
    n = F.col(count) if isinstance(count, str) else count
    top = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SHARE_UNIT).cast("decimal(10,0)")
    below = (F.col(total) + F.col(terms) * SMOOTHING).cast("decimal(20,0)")
    return 1 + F.call_function("div", top, below)


def block_sums(zero: np.ndarray, source: np.ndarray, value: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """For each pair of groups the sum of the differences of their shares over the terms of one block.

    ``zero`` is each group's share of a term that it lacks; the other arrays hold a row per bitmap:
    its group, the share that its count means, and its terms.
    """
    held = np.zeros(len(zero), np.uint64)
    np.bitwise_or.at(held, source, bits)
    source = np.concatenate([source, np.arange(len(zero))])
    value = np.concatenate([value, zero])
    bits = np.concatenate([bits, np.bitwise_or.reduce(held) & ~held])
    order = np.argsort(source, kind="stable")
    source, value, bits = source[order], value[order], bits[order]
    first = np.searchsorted(source, np.arange(len(zero)))
    sums = np.zeros((len(zero), len(zero)), np.int64)
    for a in range(0, len(source), _SLAB):
        rows = slice(a, a + _SLAB)
        cells = np.bitwise_count(bits[rows, None] & bits).astype(np.int64) * np.abs(value[rows, None] - value)
        np.add.at(sums, source[rows], np.add.reduceat(cells, first, 1))
    return sums


def pair_sums(bitmaps: DataFrame, groups: DataFrame) -> DataFrame:
    """(context, a, b, value) for the group numbers of every pair, from ``bitmaps`` (context, block, number, p, bits)."""
    blocks = bitmaps.groupBy("context", "block").agg(F.collect_list(F.struct("number", "p", "bits")).alias("levels"))
    zeros = groups.groupBy("context").agg(F.array_sort(F.collect_list(F.struct("number", "zero"))).alias("zeros"))
    rows = blocks.join(zeros, "context").select(
        "context", F.col("zeros.zero").alias("zero"), *[F.col(f"levels.{c}").alias(c) for c in ("number", "p", "bits")]
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs() -> pa.RecordBatch:
            a, b = np.nonzero(sums)
            columns = [pa.array([context] * len(a), pa.string()), pa.array(a), pa.array(b), pa.array(sums[a, b])]
            return pa.RecordBatch.from_arrays(columns, ["context", "a", "b", "value"])

        context, sums = None, np.zeros((0, 0), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                name, zero, number, p, bits = (c[i] for c in batch.columns)
                if name.as_py() != context:
                    yield pairs()
                    context, sums = name.as_py(), np.zeros((len(zero), len(zero)), np.int64)
                sums += block_sums(*(x.values.to_numpy() for x in (zero, number, p)), bits.values.to_numpy().view(np.uint64))
        yield pairs()

    found = rows.sortWithinPartitions("context").mapInArrow(compare, "context string, a bigint, b bigint, value bigint")
    return found.groupBy("context", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame, context: str = "lang", group: str = "source", text: str = "text", least_docs: int = 30, top: int = 50
) -> DataFrame:
    """How far each group of a context is from the others, and the terms that set it apart.

    Terms are words in ``least_docs`` or more documents of the context. A group's share of a term is
    that of ``share``. Rows are ranked from 1 by ``value``, the largest first:

    * part 'pair': ``item`` is each other group of the context, ``value`` the sum over all terms of
      the difference of their shares (0 without terms).
    * part 'term': ``item`` is a term that occurs in the group more than in the whole context,
      ``value`` how much larger its share is there. The first ``top`` are returned.

    A null context, group or text is ''. Every group of the table takes part, also without any term.
    An empty table gives no rows.
    """
    counts = materialised(group_term_counts(docs, context, group, text), "term-counts")
    terms = counts.filter("term is not null").groupBy("context", "term").agg(F.sum("n").alias("in_context"), F.sum("docs").alias("docs"))
    terms = terms.filter(F.col("docs") >= least_docs).select("context", "term", "in_context", (-F.col("in_context")).alias("rarity"))
    terms = materialised(add_row_index(terms, ["context", "rarity", "term"], "term_no"), "terms")
    kept = materialised(counts.drop("docs").join(terms, ["context", "term"]), "group-terms")

    whole = terms.groupBy("context").agg(F.sum("in_context").alias("context_total"), F.count(F.lit(1)).alias("n_terms"))
    totals = kept.groupBy("context", "grp").agg(F.sum("n").alias("total"))
    groups = counts.filter("term is null").select("context", "grp").join(totals, ["context", "grp"], "left").join(whole, "context", "left")
    groups = groups.na.fill(0, ["total", "context_total", "n_terms"]).withColumn(
        "number", F.row_number().over(Window.partitionBy("context").orderBy("grp")).cast("long") - 1
    )
    groups = materialised(groups.withColumn("zero", F.when(F.col("n_terms") > 0, share(F.lit(0), "total", "n_terms"))), "groups")

    shares = kept.join(groups, ["context", "grp"]).withColumn("p", share("n", "total", "n_terms"))
    bit = F.expr("shiftleft(1L, cast(term_no % 64 as int))")
    bitmaps = shares.groupBy("context", F.expr("term_no div 64").alias("block"), "number", "p").agg(F.bit_or(bit).alias("bits"))
    names = groups.select("context", "number", "grp")
    pairs = names.toDF("context", "a", "grp").join(names.toDF("context", "b", "item"), "context").filter("a != b")
    pairs = pairs.join(pair_sums(bitmaps, groups), ["context", "a", "b"], "left").select(
        "context", "grp", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")
    )
    ahead = shares.select(
        "context", "grp", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - share("in_context", "context_total", "n_terms")).alias("value")
    ).filter("value > 0")
    ranking = Window.partitionBy("context", "grp").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(ranking)) for rows in (pairs, ahead)]
    return ranked[0].unionByName(ranked[1].filter(F.col("rank") <= top)).select(
        F.col("context").alias(context), F.col("grp").alias(group), "part", "item", "value", "rank"
    )
