"""Token-id files compressed by a grammar of frequent pairs.

Ids are written in blocks of whole documents. In each block the most frequent pairs of adjacent
symbols are replaced by new symbols, again and again, until no pair is frequent. A block stores the
rules and the number of ids that each new symbol stands for, so that any stretch of a document can
be decoded without its neighbours. No rule crosses the end of a document.

The files are Parquet, so they can lie in any store that Spark reaches and appear only when whole.
"""

from __future__ import annotations


from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bomflow.llm.chunks import each_ids, library_encoder

# New symbols are numbered from here; token ids are below.
FIRST_SYMBOL = 1 << 24

# A pair must occur so often in a block to get a rule: a rule costs as much as it saves below that.
LEAST_COUNT = 4

# Ids per block. A longer document has a block of its own.
BLOCK_IDS = 1_000_000

BLOCK_SCHEMA = (
    "shard int, block int, first_doc bigint, n_ids bigint, doc_ids binary, doc_sizes binary, "
    "rules binary, expansion binary, doc_starts binary, symbols binary"
)

_SLOTS = 20


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, is-last-of-its-document, rules) of ``ids``; ``ends`` holds the position after each document.

    Rule r is a row (left, right) and defines the symbol FIRST_SYMBOL + r.
    """
    symbols = ids.astype(np.int64)
    last = np.zeros(len(symbols), bool)
    last[ends[ends > 0] - 1] = True
    # Where a pair begins that may be frequent. One that is not can't become so: only new symbols make new pairs.
    live = ~last
    rules: list[np.ndarray] = []
    n_rules = 0
    while True:
        at = np.flatnonzero(live)
        keys = symbols[at] << 32 | symbols[at + 1]
        # Of a run of one symbol every second pair is free.
        same = np.flatnonzero(keys >> 32 == keys & 0xFFFFFFFF)
        if same.size:
            start = np.diff(at[same], prepend=-2) > 1
            place = np.arange(len(same)) - np.maximum.accumulate(np.where(start, np.arange(len(same)), 0))
            free = np.ones(len(at), bool)
            free[same[place % 2 == 1]] = False
            at, keys = at[free], keys[free]
        ordered = np.sort(keys)
        heads = np.flatnonzero(np.diff(ordered, prepend=-1))
        counts = np.diff(np.append(heads, len(ordered)))
        often = counts >= LEAST_COUNT
        if not often.any():
            break
        pairs = ordered[heads[often]][np.argsort(-counts[often], kind="stable")]
        # Of pairs with the same slot the most frequent is taken now, the others in a later round.
        table, slots = np.full(1 << _SLOTS, -1, np.int32), _slot(pairs)
        table[slots[::-1]] = np.arange(len(pairs), dtype=np.int32)[::-1]
        shared = np.zeros(1 << _SLOTS, bool)
        shared[slots[table[slots] != np.arange(len(pairs))]] = True
        slots = _slot(keys)
        rule = table[slots]
        chosen = (rule >= 0) & (pairs[rule] == keys)
        live[at[~chosen & ~shared[slots]]] = False
        at, rule = at[chosen], rule[chosen]
        # Of overlapping pairs the more frequent goes first.
        rank = np.full(len(symbols) + 1, np.iinfo(np.int32).max, np.int32)
        rank[at + 1] = rule
        first = (rule <= rank[at]) & (rule <= rank[at + 2])
        at, rule = at[first], rule[first]
        # What is left of the others may not be frequent any more; the first pair always is.
        taken = np.bincount(rule, minlength=len(pairs)) >= LEAST_COUNT
        at, rule = at[taken[rule]], rule[taken[rule]]
        used, number = pairs[taken], (np.cumsum(taken) - 1)[rule]
        rules.append(np.stack([used >> 32, used & 0xFFFFFFFF], 1))
        symbols[at] = FIRST_SYMBOL + n_rules + number
        last[at] = last[at + 1]
        n_rules += len(used)
        live[at] = live[at[at > 0] - 1] = True
        live &= ~last
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols, last, live = symbols[left], last[left], live[left]
    return symbols, last, np.concatenate(rules) if rules else np.empty((0, 2), np.int64)


def expansion_lengths(rules: np.ndarray) -> np.ndarray:
    """The number of ids that each rule's symbol stands for."""
    length = np.ones(len(rules), np.int64)
    known = np.zeros(len(rules), bool)
    while not known.all():
        sides = rules - FIRST_SYMBOL
        ready = ~known & ((sides < 0) | known[np.maximum(sides, 0)]).all(1)
        length[ready] = np.where(sides[ready] < 0, 1, length[np.maximum(sides[ready], 0)]).sum(1)
        known |= ready
    return length


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while (new := symbols >= FIRST_SYMBOL).any():
        size = np.where(new, 2, 1)
        at = np.cumsum(size) - size
        out = np.empty(int(size.sum()), np.int64)
        out[at[~new]] = symbols[~new]
        sides = rules[symbols[new] - FIRST_SYMBOL]
        out[at[new]], out[at[new] + 1] = sides[:, 0], sides[:, 1]
        symbols = out
    return symbols


class Block:
    """A written block, for random access to its documents."""

    def __init__(self, row: dict):
        self.doc_ids = np.frombuffer(row["doc_ids"], "<i8")
        self.sizes = np.frombuffer(row["doc_sizes"], "<i8")
        self._rules = np.frombuffer(row["rules"], "<i4").astype(np.int64).reshape(-1, 2)
        self._expansion = np.frombuffer(row["expansion"], "<i4")
        self._starts = np.frombuffer(row["doc_starts"], "<i8")
        self._symbols = np.frombuffer(row["symbols"], "<i4").astype(np.int64)

    def ids(self, doc: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the block's document number ``doc``, decoding only what covers them."""
        stop = int(self.sizes[doc]) if stop is None else min(stop, int(self.sizes[doc]))
        symbols = self._symbols[self._starts[doc] : self._starts[doc + 1]]
        new = symbols >= FIRST_SYMBOL
        size = np.ones(len(symbols), np.int64)
        size[new] = self._expansion[symbols[new] - FIRST_SYMBOL]
        ends = np.cumsum(size)
        a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop) + 1
        skipped = int(ends[a - 1]) if a else 0
        return expand(symbols[a:b], self._rules)[start - skipped : stop - skipped].astype("<u4")

    def all_ids(self) -> np.ndarray:
        """The ids of all documents, one after another: each rule is expanded once and then looked up."""
        first = np.cumsum(self._expansion) - self._expansion
        known = expand(self._rules.ravel(), self._rules)
        new = np.flatnonzero(self._symbols >= FIRST_SYMBOL)
        rule = self._symbols[new] - FIRST_SYMBOL
        size = np.ones(len(self._symbols), np.int64)
        size[new] = self._expansion[rule]
        at = np.cumsum(size) - size
        out = np.repeat(self._symbols, size)
        count = size[new]
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        out[np.repeat(at[new], count) + step] = known[np.repeat(first[rule], count) + step]
        return out.astype("<u4")


def _block_row(shard: int, block: int, doc_ids: list[int], ids: list[np.ndarray]) -> dict:
    sizes = np.array([len(x) for x in ids], "<i8")
    symbols, last, rules = compress(np.concatenate(ids), np.cumsum(sizes))
    return {
        "shard": shard,
        "block": block,
        "first_doc": doc_ids[0],
        "n_ids": int(sizes.sum()),
        "doc_ids": np.array(doc_ids, "<i8").tobytes(),
        "doc_sizes": sizes.tobytes(),
        "rules": rules.astype("<i4").tobytes(),
        "expansion": expansion_lengths(rules).astype("<i4").tobytes(),
        "doc_starts": np.concatenate([[0], np.flatnonzero(last) + 1]).astype("<i8").tobytes(),
        "symbols": symbols.astype("<i4").tobytes(),
    }


_ARROW = pa.schema(
    [("shard", pa.int32()), ("block", pa.int32()), ("first_doc", pa.int64()), ("n_ids", pa.int64())]
    + [(n, pa.binary()) for n in ("doc_ids", "doc_sizes", "rules", "expansion", "doc_starts", "symbols")]
)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode whole texts and write their ids to ``folder``, in ascending order of the integer ``doc_id``.

    ``tokenizer`` is a file of the tokenizers library that every executor can open; ``end_id`` is
    appended to each document, so that an empty or null text has one id. Rows without an id are
    an error; rows that repeat an id are all written, by text. Other columns are not read.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, block = library_encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        ids: list[np.ndarray] = []
        size = 0
        end = np.array([end_id], np.uint32)
        for batch in batches:
            for key, own in zip(batch.column(0).to_pylist(), each_ids(encoder, batch.column(1)), strict=True):
                if ids and size + len(own) >= BLOCK_IDS:
                    yield pa.RecordBatch.from_pylist([_block_row(shard, block, doc_ids, ids)], _ARROW)
                    doc_ids, ids, size, block = [], [], 0, block + 1
                doc_ids.append(key)
                ids.append(np.concatenate([own, end]))
                size += len(own) + 1
        if ids:
            yield pa.RecordBatch.from_pylist([_block_row(shard, block, doc_ids, ids)], _ARROW)

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    rows = rows.withColumn("id", F.when(F.col("id").isNull(), F.raise_error(F.lit("a document has no id"))).otherwise(F.col("id")))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")
    _block_starts(docs.sparkSession.read.parquet(f"{folder}/blocks")).write.parquet(f"{folder}/starts")


def _block_starts(blocks: DataFrame) -> DataFrame:
    """(shard, block, block_start): ids before each block, those of earlier shards (one row each) and of earlier blocks of its own."""
    sizes = blocks.select("shard", "block", "n_ids")
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("block_start", F.coalesce(F.sum("n_ids").over(within), F.lit(0))).join(shards, "shard")
    return starts.select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("block_start"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per written document: doc_id, start (ids of all documents before it), n_tokens and ids (uint32 bytes)."""
    files = spark.read.parquet(f"{folder}/blocks")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row)
                ends = np.cumsum(block.sizes)
                before, ids = ends - block.sizes, block.all_ids()
                for a in range(0, len(block.sizes), 500):
                    part = range(a, min(a + 500, len(block.sizes)))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([row["shard"]] * len(part), pa.int32()),
                            pa.array([row["block"]] * len(part), pa.int32()),
                            pa.array(block.doc_ids[part.start : part.stop]),
                            pa.array(before[part.start : part.stop]),
                            pa.array(block.sizes[part.start : part.stop]),
                            pa.array([ids[before[k] : ends[k]].tobytes() for k in part], pa.binary()),
                        ],
                        ["shard", "block", "doc_id", "before", "n_tokens", "ids"],
                    )

    found = files.mapInArrow(documents, "shard int, block int, doc_id bigint, before bigint, n_tokens bigint, ids binary")
    starts = spark.read.parquet(f"{folder}/starts")
    return found.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


