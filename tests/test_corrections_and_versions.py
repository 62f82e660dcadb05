"""The correction worklist and the version store."""

from __future__ import annotations

from pyspark.sql import functions as F

from bomflow import jobs
from bomflow.operators.extraction import extract_as_of
from bomflow.operators.hierarchy import extract_nodes
from bomflow.plans.corrections import correction_worklist
from bomflow.plans.versions import CONTENT_COLUMNS, contents_at, row_versions, write_versions

from tests.helpers import extract_rows, path


def node(spec: str, code: str | None = "", **other) -> dict:
    return {"physical_instance_path": path(spec), "ref_id": spec[-1] * 10, "ref_e_gfe": code} | other


def part(spec: str) -> dict:
    return node(spec, ref_v_custodiscipline="OCI", refinst_e_parenttype="ASM")


def test_worklist_of_a_small_tree(spark):
    rows = [
        node("A", "?"), node("A/B", "12"), node("A/B/C", None), node("D/B", "34"),
        part("A/B/C/P"), part("A/B/C/Q"),  # code of B, which has two
        part("A/M/C/P"),  # C has no code, M no node
        part("A/A/P"), part("A/P"),  # only A, without a valid code
        part("P"),
    ]
    found = {tuple(r) for r in correction_worklist(extract_nodes(extract_rows(spark, rows))).collect()}
    assert found == {
        ("B" * 10, "conflict", 2, path("A/B/C/P")),
        ("M" * 10, "missing", 1, path("A/M/C/P")),
        ("C" * 10, "uncoded", 1, path("A/M/C/P")),
        ("A" * 10, "uncoded", 2, path("A/A/P")),
    }
    assert correction_worklist(extract_nodes(extract_rows(spark, []))).count() == 0


def test_versions_of_rows_that_leave_and_return(spark, scratch):
    # Made-up rows: name, body, day of January. The body 'other' has runs of its own, and one time is broken.
    seen = [("a", None, d) for d in (1, 2, 4, 4)] + [("b", None, 3), ("a", "other", 2), ("b", "other", 9)]
    rows = [{"ref_id": r, "body_name": b, "timestamp_extraction": f"{d:02d}0124-000000"} for r, b, d in seen]
    extract = extract_rows(spark, [*rows, {"ref_id": "a", "timestamp_extraction": "soon"}])
    write_versions(extract, f"{scratch}/versions", f"{scratch}/bad")
    day = lambda t: t and t.day
    found = sorted((r.ref_id, r.body_name or "", day(r.valid_from), day(r.valid_to)) for r in spark.read.orc(f"{scratch}/versions").collect())
    assert found == [("a", "", 1, 3), ("a", "", 4, None), ("a", "other", 2, 9), ("b", "", 3, 4), ("b", "other", 9, None)]
    assert [r.timestamp_extraction for r in spark.read.orc(f"{scratch}/bad").collect()] == ["soon"]


def test_versions_restore_past_extractions(spark, sf0001):
    extract = jobs.extract_table(spark, sf0001)
    versions = row_versions(extract).cache()
    first, last = versions.agg(F.min("valid_from"), F.max("valid_from")).first()
    for time in (first, first + (last - first) / 2, last):
        time = time.replace(microsecond=0)
        want = extract_as_of(extract, time).select(*CONTENT_COLUMNS).distinct().collect()
        got = contents_at(versions, time).collect()
        assert len(got) == len(want) > 0 and set(got) == set(want)
