"""Hand-traced cases: the small tree and perimeter tables worked out by hand."""

from __future__ import annotations

import datetime as dt

from bomflow.operators.hierarchy import boundary_parts, extract_nodes, inherit_from_ancestor
from bomflow.plans.parts import parts_table
from bomflow.plans.perimeter import perimeter

from tests.helpers import extract_rows, path, seg

RUN_TS = "2024-02-01 00:00:00"


def tree_rows():
    def row(p, code, disc, parent, ext, ref=None):
        r = {"physical_instance_path": path(p) if p is not None else None, "ref_e_gfe": code,
             "ref_v_custodiscipline": disc, "refinst_e_parenttype": parent, "ref_e_ref_externe": ext}
        r["ref_id"] = ref if ref is not None else (p.split("/")[-1] * 10 if p else "S" * 10)
        return r

    return [
        row("A", "12", "ASM", "", ""),
        row("A/B", "", "ASM", "ASM", ""),
        row("A/C", "07", "ASM", "ASM", ""),
        row("A/D", "AB", "ASM", "ASM", ""),
        row("A/E", None, "ASM", "ASM", ""),
        row("F", "N/A", "ASM", "", ""),
        row("A/B/G", "99", "OCI", "ASM", "123456789"),
        row("A/B/G", "99", "OCI", "ASM", "123456789"),
        row("A/C/H", "", "OCI", "ASM", "1234567890"),
        row("F/I", "55", "IND", "ASM", "1"),
        row("A/Z/J", "", "IND", "ASM", "1"),
        row("M", "44", "IND", "ASM", "1"),
        row("A/D/K", "", "IND", "ASM", "1"),
        row("A/E/L", "", "IND", "ASM", "1"),
        row("A/N", "", "OCI", "ASM", None),
        row("A/B/G/O", "", "OCI", "OCI", "1"),
        row("A/P", "", "OCI", "", "1"),
        row("A/Q", "", "OCI", None, "1"),
        row("A/R", "", "OCI", "ASM", "1", ref="x"),
        row(None, "", "OCI", "ASM", "1"),
    ]


EXPECTED = {
    "A/B/G": ("12", "0"),
    "A/C/H": ("7", "1"),
    "F/I": ("0", "2"),
    "A/Z/J": ("0", "2"),
    "M": ("0", "2"),
    "A/D/K": ("AB", "2"),
    "A/E/L": ("12", "2"),
    "A/N": ("12", "3"),
}


def test_tree_golden(spark):
    extract = extract_rows(spark, tree_rows())
    assert extract.count() == 20
    got = {r["id"]: (r["GFE"], r["ociInd"], r["processingDate"]) for r in parts_table(extract, RUN_TS).collect()}
    assert got == {path(p): (g, c, RUN_TS) for p, (g, c) in EXPECTED.items()}


def test_skip_missing_climbs_past_gap(spark):
    extract = extract_rows(spark, tree_rows())
    nodes = extract_nodes(extract)
    skip = {r["physical_instance_path"]: (r["value"], r["status"], r["distance"])
            for r in inherit_from_ancestor(boundary_parts(nodes), nodes, on_missing="skip").collect()}
    stop = {r["physical_instance_path"]: (r["value"], r["status"], r["distance"])
            for r in inherit_from_ancestor(boundary_parts(nodes), nodes).collect()}
    assert stop[path("A/Z/J")] == ("0", "missing", 1)
    assert skip[path("A/Z/J")] == ("12", "found", 2)
    assert stop[path("M")] == ("0", "none", None)
    assert stop[path("A/D/K")] == ("AB", "found", 1)
    for p, (value, status, distance) in stop.items():
        if status == "found":
            assert skip[p] == (value, status, distance)


def test_short_segments_and_leading_separator(spark):
    rows = [
        {"physical_instance_path": "/" + seg("T"), "ref_id": "T" * 10, "ref_v_custodiscipline": "OCI",
         "refinst_e_parenttype": "ASM", "ref_e_ref_externe": "1"},
        {"physical_instance_path": "AB.1/" + seg("U"), "ref_id": "U" * 10, "ref_v_custodiscipline": "IND",
         "refinst_e_parenttype": "ASM", "ref_e_ref_externe": "1"},
        {"physical_instance_path": "AB.9", "ref_id": "AB.1", "ref_e_gfe": "42", "ref_v_custodiscipline": "ASM"},
        {"physical_instance_path": seg("V") + "/" + seg("W") + "/", "ref_id": "W" * 10, "ref_v_custodiscipline": "OCI",
         "refinst_e_parenttype": "ASM", "ref_e_ref_externe": "1"},
        {"physical_instance_path": seg("V"), "ref_id": "V" * 10, "ref_e_gfe": "09", "ref_v_custodiscipline": "ASM"},
    ]
    extract = extract_rows(spark, rows)
    nodes = extract_nodes(extract)
    got = {r["physical_instance_path"]: (r["value"], r["status"], r["distance"])
           for r in inherit_from_ancestor(boundary_parts(nodes), nodes).collect()}
    # The empty segment from a leading '/' is an ancestor whose key is '' and has no node.
    assert got["/" + seg("T")] == ("0", "missing", 1)
    # A short segment is its own key: 'AB.1' is carried by a node with code 42.
    assert got["AB.1/" + seg("U")] == ("42", "found", 1)
    # Trailing separators are removed before the path is split.
    assert got[seg("V") + "/" + seg("W") + "/"] == ("9", "found", 1)


def test_duplicate_paths_choose_least_row(spark):
    base = {"physical_instance_path": path("A/B"), "ref_id": "B" * 10, "ref_v_custodiscipline": "OCI",
            "refinst_e_parenttype": "ASM", "ref_e_ref_externe": "1"}
    rows = [dict(base, refinst_e_id_physique_aplt="2"), dict(base, refinst_e_id_physique_aplt=None),
            dict(base, refinst_e_id_physique_aplt="1", ref_v_custodiscipline="ASM")]
    nodes = extract_nodes(extract_rows(spark, rows)).collect()
    assert len(nodes) == 1 and nodes[0]["refinst_e_id_physique_aplt"] is None


def test_shared_ids_smallest_path_wins(spark):
    rows = [
        {"physical_instance_path": path("Q"), "ref_id": "Q" * 10, "ref_e_gfe": "N/A"},
        {"physical_instance_path": path("R/Q"), "ref_id": "Q" * 10, "ref_e_gfe": "33"},
        {"physical_instance_path": path("Q/S"), "ref_id": "S" * 10, "ref_v_custodiscipline": "OCI",
         "refinst_e_parenttype": "ASM", "ref_e_ref_externe": "1"},
    ]
    nodes = extract_nodes(extract_rows(spark, rows))
    got = inherit_from_ancestor(boundary_parts(nodes), nodes).collect()
    # 'QQQQQQQQQQ.1' < 'RRRRRRRRRR.1/...', so the invalid code wins the lookup and the climb ends at the root.
    assert [(r["value"], r["status"]) for r in got] == [("0", "none")]


def test_perimeter_golden(spark):
    rows = [
        ("F1", "X", "B1", "310117_235959"), ("F1", "X", "B1", "010217_000000"),
        ("F1", "X", "B2", "120717-213005"), ("F1", "X", "B2", "120717-213005"),
        ("F2", "Y", "B1", "120799_213005"),
        ("F3", "Y", "B1", "310217_100000"), ("F3", "Y", "B1", "010117_000000"),
        ("F4", "Y", "B1", "bad"), ("F4", "Y", "B1", None),
        (None, None, "B1", "010117_000000"),
    ]
    extract = extract_rows(spark, [dict(filter_name=a, family_name=b, body_name=c, timestamp_extraction=d) for a, b, c, d in rows])
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in perimeter(extract, RUN_TS).collect()}
    run = dt.datetime(2024, 2, 1)
    assert got == {
        ("F1", "X", "B1"): (dt.datetime(2017, 2, 1), run),
        ("F1", "X", "B2"): (dt.datetime(2017, 7, 12, 21, 30, 5), run),
        ("F2", "Y", "B1"): (dt.datetime(2099, 7, 12, 21, 30, 5), run),
        ("F3", "Y", "B1"): (dt.datetime(2017, 1, 1), run),
        ("F4", "Y", "B1"): (None, run),
        (None, None, "B1"): (dt.datetime(2017, 1, 1), run),
    }
