"""Exact and near duplicates against brute force, and shard placement."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bomflow.llm.exact_dedup import exact_duplicates
from bomflow.llm import near_dedup
from bomflow.llm.near_dedup import (
    DEPTH, MISSED, exhaustive_links, leader_links, links_between_groups, n_trees, near_duplicates, tree_nodes, unsettled_rows
)
from bomflow.llm.sharding import assign_shards, slot_owners

from .conftest import TEXTS


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("keep", ["min", "max"])
def test_exact_duplicates(documents, no_documents, keep):
    rows = exact_duplicates(documents, keep=keep).collect()
    groups: dict[str, list[int]] = {}
    for doc, text in TEXTS:
        groups.setdefault(lower(text), []).append(doc)
    best = min if keep == "min" else max
    want = Counter((doc, best(ids), len(ids), doc == best(ids)) for ids in groups.values() for doc in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows) == want
    assert exact_duplicates(no_documents).count() == 0


def brute_components(texts: dict[int, str | None], width: int) -> dict[int, tuple[int, int]]:
    """(set size, smallest linked id) of each document, comparing all pairs."""
    sets = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    root = {d: d for d in texts}

    def find(d: int) -> int:
        while root[d] != d:
            d = root[d]
        return d

    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {d: (len(sets[d]), find(d)) for d in texts}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(spark, width):
    # Made-up documents: a large group of near copies, chains of edits, short and empty texts.
    pick = random.Random(5)
    word = lambda: pick.choice("abcdefghij") + pick.choice("klmnopqrst") + str(pick.randrange(40))
    base = [word() for _ in range(120)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: "one", 3: "ONE", 4: "one two", 5: "  one\ttwo "}
    for i in range(100, 400):
        own = list(base)
        own[pick.randrange(120)] = word()
        texts[i] = " ".join(own)
    for i in range(400, 600):
        own = [word() for _ in range(60)] if i % 4 == 0 else own[:-2] + [word()]
        texts[i] = " ".join(own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, width=width).collect()}
    want = brute_components(texts, width)
    assert got.keys() == want.keys()
    assert got == want


def test_first_links_grow_with_the_rows():
    near = np.array([[1, 0.95, 0.9, 0.6], [0.95, 1, 0.9, 0.6], [0.9, 0.9, 1, 0.8], [0.6, 0.6, 0.8, 1]])
    assert exhaustive_links(near, 0.8) == [(0, 1), (0, 2), (2, 3)]
    # A node too large for pairs: sketches that agree in the given share of their places.
    sketch = np.zeros((100, 128), np.uint8)
    sketch[99, :60] = 1
    assert leader_links(sketch, np.full(100, 50), 0.8) == [(0, x) for x in range(1, 99)]


def near_groups(spark, sets: list[set[str]]) -> dict[int, tuple[int, int]]:
    docs = spark.createDataFrame([(i, " ".join(sorted(x))) for i, x in enumerate(sets)], "doc_id bigint, text string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs.repartition(4), width=1).collect()}


def test_a_failed_link_leaves_no_row_of_a_large_node_out(spark):
    # Made-up word sets: in each group 80 near copies, and rows just above or below the threshold to them and to each other.
    pick, want, sets = random.Random(3), {}, []
    for g in range(3):
        base, own = [f"g{g}w{i}" for i in range(200)], []
        for i in range(140):
            cut = 1 if i < 80 else pick.randrange(22, 27)
            own.append(set(pick.sample(base, 200 - cut)) | {f"g{g}r{i}n{j}" for j in range(cut)})
        start = len(sets)
        found = brute_components({i: " ".join(x) for i, x in enumerate(own)}, 1)
        want |= {start + i: (n, start + first) for i, (n, first) in found.items()}
        sets += own
    assert near_groups(spark, sets) == want


def test_texts_just_below_the_threshold_are_compared_in_blocks(spark, monkeypatch):
    # Made-up word sets: all alike by 0.77 to 0.81, so that few links hold and nearly all pairs have to be compared.
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 9_000)
    pick = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    sets = [set(pick.sample(base, 150 - (cut := pick.randrange(16, 20)))) | {f"r{i}n{j}" for j in range(cut)} for i in range(600)]
    want = brute_components({i: " ".join(x) for i, x in enumerate(sets)}, 1)
    assert len({first for _, first in want.values()}) > 50
    assert near_groups(spark, sets) == want


def test_a_node_cut_by_the_partitions_is_compared_whole(spark):
    # Made-up word sets, all in one node that lies over many partitions.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        base = [f"w{i}" for i in range(200)]
        sets = [set(base) - {f"w{i}", f"w{i + 1}"} for i in range(150)]
        assert {first for _, first in near_groups(spark, sets).values()} == {0}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_rows_of_deep_nodes_are_told():
    path = np.zeros((70, DEPTH), np.uint8)
    path[65:, 3] = range(1, 6)
    nodes, deep = tree_nodes(np.zeros(70, int), path)
    assert deep == [(0, 65)] and nodes == [(0, 65, DEPTH)]
    assert (1 - 0.8**DEPTH) ** n_trees(0.8, DEPTH) <= MISSED


def test_rows_that_may_be_linked_with_another_group_are_unsettled():
    sketch = np.zeros((6, 100), np.uint8)
    sketch[0, :12] = 1
    sketch[2, 12:19] = 1
    sketch[3:, :] = 9
    label = unsettled_rows(sketch, np.full(6, 50), np.array([0, 1, 1, 5, 5, 5]), 0.8)
    assert label[0] == label[1] == label[2] >= 0 and set(label[3:]) == {-1}


def test_each_confirmed_link_joins_two_groups():
    sets = [np.arange(a, a + 100, dtype=np.uint64) for a in (0, 5, 10, 15, 30, 500)]
    links = links_between_groups(sets, np.array([7, 7, 8, 9, 10, 11]), 80)
    assert len(links) == 2 and {x for pair in links for x in pair} <= {0, 1, 2, 3}


def test_near_duplicates_of_odd_rows(documents, no_documents):
    rows = near_duplicates(documents, width=2).collect()
    assert len(rows) == len(TEXTS)
    assert {r.doc_id: r.component_id for r in rows} == {d: 1 if d == 8 else d for d, _ in TEXTS}
    assert near_duplicates(no_documents).count() == 0


def test_slots_are_even_and_stable():
    names = [f"s{i}" for i in range(12)]
    before, after = slot_owners(names, 4099), slot_owners(names + ["new"], 4099)
    counts = Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    moved = sum(a != b and b != 12 for a, b in zip(before, after, strict=True))
    assert moved < 0.15 * 4099
    with pytest.raises(ValueError):
        slot_owners([])


def test_shard_placement(spark, documents):
    names = [f"s{i}" for i in range(5)]
    rows = spark.range(20_000).withColumn("shard", F.lit("old"))
    placed = assign_shards(rows, names, F.col("id"))
    assert placed.columns == ["id", "shard"]
    counts = {r.shard: r["count"] for r in placed.groupBy("shard").count().collect()}
    assert counts.keys() == set(names) and max(counts.values()) < 1.1 * min(counts.values())
    owners = slot_owners(names)
    some = placed.filter("id < 50").withColumn("slot", F.pmod(F.xxhash64("id"), F.lit(len(owners)))).collect()
    assert all(r.shard == names[owners[r.slot]] for r in some)
    # Null keys are placed too, and other columns are kept.
    assert assign_shards(documents, names, F.col("lang")).count() == len(TEXTS)
