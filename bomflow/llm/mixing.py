"""Mix sources to target weights: every source is cut at its budget of words, in a random but fixed order.

Each document has a hash-random key. The documents of a source are range-sorted by it, and prefix
sums of their word counts tell where the budget ends. The sums are distributed: ranges of keys are
summed side by side and shifted by the sums of the ranges before them. A budget beyond the source's
size takes whole epochs first. Only ids' keys and counts are shuffled, never texts, and what is kept
of the result is one cut per source, which places every document wherever it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomflow.session import materialised

# Words are runs of characters other than blanks and ASCII control spaces.
WORD = r"[^\x20\x09-\x0D]+"
_GAP = r"[\x20\x09-\x0D]+"

# A source's keys are summed in 4096 ranges of equal width.
_RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (with columns source_size and weight) with each source's ``target``.

    The targets are in proportion to the weights and add up to ``share`` times all sizes. None is
    above ``most`` times its source's size: the excess goes to the other sources by weight, until
    none is above. If that can't be met, every source has its most.
    """
    limit = F.col("source_size") * F.lit(float(most))
    level, capped = 0.0, -1
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        total, held, open_weight, n = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)
        ).first()
        if n == capped or not open_weight:
            break
        level, capped = (share * total - (held or 0.0)) / open_weight, n
    target = limit if not open_weight else F.least(limit, F.col("weight") * F.lit(level))
    return sources.withColumn("target", target)


def source_cuts(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` (source, source_size, target) with whole ``epochs`` and the place where the last one is cut.

    ``rows`` has source, key and size. The last epoch takes all documents before ``cut_key`` and, of
    those at it, the words from ``cut_from`` to ``budget`` out of the words up to ``cut_to``.
    """
    budget = F.round("target").cast("long")
    plan = sources.filter("source_size > 0").select(
        F.col("source").alias("_source"),
        F.expr("cast(round(target) as bigint) div source_size").alias("epochs"),
        (budget % F.col("source_size")).alias("budget"),
    )
    ranged = rows.filter("size > 0").withColumn("range", F.shiftright("key", 64 - _RANGE_BITS))
    in_range = Window.partitionBy("source", "range").orderBy("key")
    ordered = ranged.repartitionByRange("source", "range").select("source", "range", "key", F.sum("size").over(in_range).alias("upto"))
    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(F.col("source").alias("_source"), F.col("range").alias("_range")).agg(F.sum("size").alias("size"))
    sums = sums.select("_source", "_range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    placed = ordered.join(sums, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range"))).select(
        "source", "key", (F.col("upto") + F.col("before")).alias("upto")
    )
    inside = F.col("upto") > F.col("budget")
    cut = placed.join(plan, F.col("source").eqNullSafe(F.col("_source"))).groupBy("source", "epochs", "budget").agg(
        F.min(F.when(inside, F.struct("upto", "key"))).alias("at"), F.coalesce(F.max(F.when(~inside, F.col("upto"))), F.lit(0)).alias("cut_from")
    )
    cut = cut.select(F.col("source").alias("_source"), "epochs", "budget", "cut_from", F.col("at.upto").alias("cut_to"), F.col("at.key").alias("cut_key"))
    return sources.join(cut, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 2.0,
    doc_id: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``, all in words.

    ``weights`` has one row (source, weight) per source; null is a source of its own, and rows of a
    source without a weight are left out. ``taken`` is what the mix takes of a document: 0, some of
    its words, all of them, or more than once all. A source's rows take its target, rounded to whole
    words. Rows that repeat an id share its place in the order, and with it a cut. A null id is an id.
    A null or empty text has size 0. Existing columns of the four names are replaced.
    """
    key = F.xxhash64(F.lit(seed), F.col(doc_id))
    rows = materialised(docs.select(F.col(source).alias("source"), key.alias("key"), word_count(F.col(text)).alias("size")), "document-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    sources = materialised(sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "source-sizes")
    cuts = materialised(source_cuts(rows, share_targets(sources, share, most)), "source-cuts")
    cuts = cuts.select([F.col(c).alias(f"_{c}") for c in cuts.columns])
    size = F.col("_size")
    part = (
        F.when(F.col("_key") < F.col("_cut_key"), size)
        .when(F.col("_key") == F.col("_cut_key"), F.expr("_size * (_budget - _cut_from) div (_cut_to - _cut_from)"))
        .otherwise(0)
    )
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken")]
    sized = docs.withColumns({"_key": key, "_size": word_count(F.col(text))})
    return sized.join(cuts, sized[source].eqNullSafe(cuts["_source"])).select(
        *kept,
        size.alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        F.coalesce(F.col("_epochs") * size + part, F.lit(0)).cast("long").alias("taken"),
    )


def mixed_texts(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The mix itself: a row for every time that a document of ``mix_sources`` is taken, numbered from 1 by ``epoch``.

    Where only some words are taken, the text ends behind them.
    """
    rows = mixed.filter("taken > 0").withColumn("epoch", F.explode(F.expr("sequence(1, cast((taken + size - 1) div size as int))")))
    left = F.col("taken") - (F.col("epoch") - 1) * F.col("size")
    lead = F.col(text).rlike(r"\A" + _GAP).cast("int")
    rest = F.element_at(F.split(F.col(text), _GAP, (left + lead + 1).cast("int")), -1)
    return rows.withColumn(text, F.when(left >= F.col("size"), F.col(text)).otherwise(F.left(F.col(text), F.length(text) - F.length(rest))))
