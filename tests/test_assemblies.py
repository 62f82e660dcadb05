"""Repeated assemblies, codes below a node and loops of part ids against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from bomflow import jobs
from bomflow.operators import graph


def repeated(paths):
    """Equal assemblies by comparing nested contents."""
    places = set()
    for p in paths:
        parts = p.rstrip("/").split("/")
        places |= {"/".join(parts[:i]) for i in range(1, len(parts) + 1)}
    children = defaultdict(list)
    for p in places:
        if "/" in p:
            children[p.rpartition("/")[0]].append(p)
    key = lambda p: p.rpartition("/")[2][:10]

    def content(p):
        return tuple(sorted((key(c), content(c)) for c in children[p]))

    def below(p):
        return sum(1 + below(c) for c in children[p])

    groups = defaultdict(list)
    for p in places:
        if children.get(p):
            groups[content(p)].append(p)
    return {
        (p, key(p), min(own), len({key(x) for x in own}), below(p)) for own in groups.values() if len({key(x) for x in own}) > 1 for p in own
    }


def codes(rows):
    """Codes below each node, by comparing all paths."""
    valid = lambda c: c if c and len(c) == 2 and c.isascii() and c.isalnum() else None
    out = Counter()
    for p, _ in rows:
        for q, c in rows:
            if p and q.startswith(p + "/"):
                out[p, valid(c)] += 1
    return {(*k, n) for k, n in out.items()}


def random_tree(seed):
    pick = random.Random(seed)
    paths = {"", "/lead/deep", "A/", "A//x"}
    for _ in range(60):
        paths.add("/".join(f"{pick.choice('ABC') * pick.choice([3, 12])}.{pick.randrange(2)}" for _ in range(pick.randrange(1, 5))))
    return [(p, pick.choice(["12", "AB", "ab", None, "", "123", "é1"])) for p in sorted(paths)]


def test_whole_extract(spark, sf0001):
    paths = [r[0] for r in jobs.extract_nodes(spark, sf0001).select("physical_instance_path").collect()]
    got = [tuple(r) for r in jobs.repeated_subassemblies(spark, sf0001).collect()]
    assert len(got) == len(set(got)) and set(got) == repeated(paths)
    mix = {r[0]: r[1] for r in jobs.subtree_code_mix(spark, sf0001).groupBy("physical_instance_path").sum("n_nodes").collect()}
    assert mix == {r[0]: r[1] for r in jobs.subtree_sizes(spark, sf0001).filter("n_descendants > 0").collect()}


def loops(edges):
    after = defaultdict(set)
    for a, b in edges:
        after[a].add(b)

    def reach(v):
        seen, left = set(), [v]
        while left:
            for w in after[left.pop()] - seen:
                seen.add(w)
                left.append(w)
        return seen

    reached = {v: reach(v) for e in edges for v in e}
    out = set()
    for v, seen in reached.items():
        if v in seen:
            own = {w for w in seen if v in reached[w]}
            out.add((v, min(own), len(own), sum(a in own and b in own for a, b in edges)))
    return out


def test_loops(spark):
    pick = random.Random(4)
    two_loops = {("b", "c"), ("c", "b"), ("c", "m"), ("m", "n"), ("n", "a"), ("a", "x"), ("x", "a"), ("s", "s"), ("q", "s"), ("", "")}
    # Keys that a loop leads to through others never get its name.
    chain = {("a", "b"), ("b", "a"), ("b", "c"), ("c", "d"), ("d", "e"), ("e", "d")}
    cases = [two_loops, chain, {(pick.choice("abcdefghijklmnop"), pick.choice("abcdefghijklmnop")) for _ in range(22)}, {("a", "b")}]
    for edges in cases:
        found = graph.key_loops(spark.createDataFrame(sorted(edges) * 2, "src string, dst string")).collect()
        assert len(found) == len(loops(edges)) and set(map(tuple, found)) == loops(edges)


def test_looped_keys_are_those_that_reach_themselves(spark, sf0001):
    found = {r.ref_key for r in jobs.ref_graph_loops(spark, sf0001).collect()}
    assert found == {r.ref_key for r in jobs.ref_graph_cycles(spark, sf0001).collect()}
