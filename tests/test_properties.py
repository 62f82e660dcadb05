"""Property tests of the inheritance on random forests against a per-row model of the rule."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bomflow.operators.hierarchy import boundary_parts, extract_nodes, inherit_from_ancestor

from tests.helpers import extract_rows

IDS = [c * 10 for c in "ABCDEFGH"]
CODES = ["12", "07", "AB", "N/A", "", None, "1", "00", "z9", "0A", "é1", "Zz"]


def model(rows, on_missing):
    """For each path: the rule applied directly, ancestor by ancestor."""
    nodes = {}
    for r in rows:
        p = r["physical_instance_path"]
        key = tuple((v is not None, v or "") for v in (r["ref_id"], r["ref_e_gfe"]))
        if p not in nodes or key < nodes[p][0]:
            nodes[p] = (key, r)
    lookup = {}
    for p, (_, r) in sorted(nodes.items()):
        lookup.setdefault(r["ref_id"], r["ref_e_gfe"])
    out = {}
    for p in nodes:
        segs = p.rstrip("/").split("/")
        result = ("0", None, "none")
        for d, s in enumerate(reversed(segs[:-1]), start=1):
            k = s[:10]
            if k not in lookup:
                if on_missing == "stop":
                    result = ("0", d, "missing")
                    break
                continue
            c = lookup[k]
            if c is not None and len(c) == 2 and c.isascii() and c.isalnum():
                result = (str(int(c)) if c.isdigit() else c, d, "found")
                break
        out[p] = result
    return out


forest = st.lists(
    st.tuples(st.lists(st.sampled_from(IDS), min_size=1, max_size=5), st.sampled_from(CODES), st.sampled_from(IDS)),
    min_size=1, max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(forest, st.sampled_from(["stop", "skip"]), st.integers(1, 6))
def test_inheritance_matches_model(spark, trees, on_missing, partitions):
    rows = []
    for ids, code, own in trees:
        path = "/".join(f"{i}.1" for i in ids)
        rows.append({"physical_instance_path": path, "ref_id": own if len(ids) > 1 else ids[-1], "ref_e_gfe": code,
                     "ref_v_custodiscipline": "ASM"})
    extract = extract_rows(spark, rows).repartition(partitions)
    nodes = extract_nodes(extract)
    got = {r["physical_instance_path"]: (r["value"], r["distance"], r["status"])
           for r in inherit_from_ancestor(nodes, nodes, on_missing=on_missing).collect()}
    # The node survivor only matters through ref_id and code here; all other columns are ''.
    assert got == model(rows, on_missing)
    assert len(got) == nodes.count()
    assert boundary_parts(nodes).count() == 0
