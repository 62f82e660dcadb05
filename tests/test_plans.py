"""Physical plans of the main jobs: no Python evaluation, no cartesian product, pruned scans."""

from __future__ import annotations

import contextlib
import io
import os
import re
from unittest import mock

from bomflow import jobs
from bomflow.operators.hierarchy import PARENT_KEY, boundary_parts, with_parent_key
from bomflow.plans import backfill
from bomflow.plans.backfill import codes_by_run, decisions_by_run, surviving_nodes
from bomflow.plans.parts import parts_stages, parts_table
from bomflow.session import checkpoint_dir, local_path
from tests.helpers import extract_rows, path


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parts_plan_stays_in_the_jvm(spark, sf0001):
    text = plan_text(jobs.parts_inherited_codes(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_perimeter_scan_reads_four_columns(spark, sf0001):
    text = plan_text(jobs.perimeter_latest_extraction(spark, sf0001))
    assert "CartesianProduct" not in text and "EvalPython" not in text
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.count(":") == 4, schema


def test_survivors_of_all_runs_are_shuffled_once(spark, sf0001):
    nodes = surviving_nodes(jobs.extract_table(spark, sf0001), ["2023-12-01 00:00:00", "2024-02-01 00:00:00"])
    assert plan_text(nodes).count("Exchange hashpartitioning") == 1


def test_extraction_times_are_not_parsed_for_every_run(spark, sf0001):
    extract = jobs.extract_table(spark, sf0001)
    few, many = (plan_text(surviving_nodes(extract, [f"2024-01-{day:02d} 00:00:00" for day in range(1, n)])) for n in (3, 30))
    assert "lambda" not in many and few.count("make_timestamp") == many.count("make_timestamp")


def test_rows_are_spread_over_the_runs_behind_the_last_shuffle(spark, sf0001):
    times = ["2023-12-01 00:00:00", "2024-02-01 00:00:00"]
    nodes = surviving_nodes(jobs.extract_table(spark, sf0001), times)
    parents = with_parent_key(boundary_parts(nodes)).select(*PARENT_KEY).distinct()
    text = plan_text(decisions_by_run(parents, codes_by_run(nodes), len(times)))
    shuffled_by = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", text)
    assert shuffled_by and not [keys for keys in shuffled_by if re.search(r"\brun#", keys)]
    # Their partitions are not merged by the size they have before that.
    assert "REPARTITION_BY_NUM" in text and "REPARTITION_BY_COL" not in text


def test_rebuilt_history_shuffles_published_columns_of_targets_only(spark):
    """Made-up nodes without copies: the long text of the one that is no target is gone before rows are shuffled."""
    row = {"ref_id": "B" * 10, "refinst_e_parenttype": "ASM", "refinst_e_localconfig": "text", "timestamp_extraction": "010124-000000"}
    rows = [row | {"physical_instance_path": path(p), "ref_v_custodiscipline": d} for p, d in (("A", "ASM"), ("B", "OCI"))]
    with mock.patch.object(backfill, "surviving_nodes", wraps=backfill.surviving_nodes) as nodes:
        published = spark.createDataFrame([("2024-02-01 00:00:00",)], "processingDate string")
        assert [r.localConfiguration for r in backfill.backfilled_history(extract_rows(spark, rows), published).collect()] == ["text"]
    assert {r.refinst_e_localconfig for r in nodes.call_args.args[0].filter("ref_v_custodiscipline = 'ASM'").collect()} == {None}


def test_parts_table_shuffles_whole_rows_once(spark, sf0001):
    folder = local_path(checkpoint_dir(spark))
    before = set(os.listdir(folder))
    text = io.StringIO()
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        with contextlib.redirect_stdout(text):
            parts_table(jobs.extract_table(spark, sf0001), jobs.RUN_TS).explain("formatted")
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    shuffled = re.findall(r"^\(\d+\) Exchange.*\nInput \[\d+\]: (.*)$", text.getvalue(), re.M)
    assert sum("refinst_e_localconfig" in columns for columns in shuffled) == 1
    assert set(os.listdir(folder)) == before


def test_parts_table_chooses_copies_by_all_columns(spark):
    """Copies that differ in what only targets publish: the least whole row survives, target or not."""
    def row(spec: str, **other: str | None) -> dict:
        base = {"physical_instance_path": path(spec), "ref_id": spec[-1] * 10, "ref_v_custodiscipline": "ASM", "refinst_e_parenttype": "ASM"}
        return base | other

    target = {"ref_v_custodiscipline": "OCI"}
    rows = [
        row("A", ref_e_gfe="10"),
        # The copy that is no target is less by its maturity, then greater.
        row("A/B", ref_maturity="1"), row("A/B", ref_maturity="2", **target),
        row("A/C", ref_maturity="2"), row("A/C", ref_maturity="1", **target),
        # The code below D is that of the copy with the least maturity, not the least code.
        row("A/D", ref_maturity="1", ref_e_gfe="30"), row("A/D", ref_maturity="2", ref_e_gfe="20"),
        row("A/D/E", **target), row("A/D/E", **target),
        row("A/F", ref_maturity=None, ref_e_gfe="50"), row("A/F", ref_maturity="", ref_e_gfe="40"),
        row("A/F/G", **target),
        row("H", **target), row("I", physical_instance_path=None, **target),
    ]
    extract = extract_rows(spark, rows)
    got = parts_table(extract, jobs.RUN_TS)
    assert {(r.id, r.maturity, r.GFE) for r in got.collect()} == {
        (path("A/C"), "1", "10"), (path("A/D/E"), "", "30"), (path("A/F/G"), "", "50"), (path("H"), "", "0"),
    }
    assert sorted(map(str, got.collect())) == sorted(map(str, parts_stages(extract, jobs.RUN_TS).parts.collect()))
