"""Graph operators against breadth-first search in plain Python."""

from __future__ import annotations

from collections import deque

from bomflow import jobs
from bomflow.operators import graph
from bomflow.operators.hierarchy import extract_nodes

from tests.helpers import extract_rows


def key_graph(paths):
    edges, vertices = set(), set()
    for p in paths:
        keys = [s[:10] for s in p.rstrip("/").split("/")]
        vertices.update(keys)
        edges.update(zip(keys, keys[1:]))
    return vertices, edges


def bfs_closure(edges):
    out = {}
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    for src in {a for a, _ in edges}:
        dist, queue = {}, deque([(src, 0)])
        seen = set()
        while queue:
            v, d = queue.popleft()
            for w in adj.get(v, ()):
                if (w not in seen):
                    seen.add(w)
                    dist[w] = d + 1
                    queue.append((w, d + 1))
        for w, d in dist.items():
            out[(src, w)] = d
    return out


def components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


PATHS = [
    "AAAAAAAAAA.1/BBBBBBBBBB.1/CCCCCCCCCC.1",
    "CCCCCCCCCC.2/AAAAAAAAAA.3",  # closes a cycle A -> B -> C -> A
    "DDDDDDDDDD.1/DDDDDDDDDD.2",  # self-loop
    "EEEEEEEEEE.1/FF.1/",  # short segment and trailing separator
    "GGGGGGGGGG.1",
    "/HHHHHHHHHH.1",  # empty root key
    "",
]


def test_against_brute_force(spark):
    extract = extract_rows(spark, [{"physical_instance_path": p, "ref_id": "x"} for p in PATHS])
    nodes = extract_nodes(extract)
    vertices, edges = key_graph(PATHS)

    got_edges = {(r[0], r[1]) for r in graph.key_edges(nodes).collect()}
    assert got_edges == edges
    closure = {(r[0], r[1]): r[2] for r in graph.transitive_closure(graph.key_edges(nodes)).collect()}
    assert closure == bfs_closure(edges)
    cycles = {r[0]: r[1] for r in graph.shortest_cycles(graph.key_edges(nodes)).collect()}
    assert cycles == {"AAAAAAAAAA": 3, "BBBBBBBBBB": 3, "CCCCCCCCCC": 3, "DDDDDDDDDD": 1}
    comps = {r[0]: r[1] for r in graph.connected_components(graph.key_vertices(nodes), graph.key_edges(nodes)).collect()}
    assert comps == components(vertices, {(a, b) for a, b in edges})


def test_closure_law_on_extract(spark, sf0001):
    """Every ancestor segment's key reaches the node's own key within its distance."""
    from bomflow import jobs

    nodes = jobs.nodes_of(spark, sf0001)
    paths = [r[0] for r in nodes.select("physical_instance_path").collect()]
    vertices, edges = key_graph(paths)
    closure = {(r[0], r[1]): r[2] for r in jobs.ancestor_closure(spark, sf0001).collect()}
    assert closure == bfs_closure(edges)
    comps = {r[0]: r[1] for r in jobs.ref_graph_components(spark, sf0001).collect()}
    assert comps == components(vertices, edges)


def test_part_id_graph_reads_paths_only(spark, sf0001, monkeypatch):
    monkeypatch.setattr(jobs.graph, "transitive_closure", lambda edges: edges)
    plan = jobs.ancestor_closure(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan
