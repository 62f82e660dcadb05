"""Loading delimited files run by run, rebuilding the history, and replacing a table's rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from bomflow import jobs
from bomflow.functions.times import extraction_time, history_time
from bomflow.operators import history, learning
from bomflow.plans.backfill import backfilled_history
from bomflow.plans.load import load_extract_lines, replace_runs
from bomflow.plans.parts import parts_table
from bomflow.schemas import EXTRACT_COLUMNS, PARTS_COLUMNS, SCOPE_COLUMNS
from bomflow.sinks import catalog

from tests.helpers import extract_rows, path


def counted(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_loading_replaces_whole_runs(spark):
    # Made-up rows: (note, filter, family, body, time text).
    def table(rows):
        return extract_rows(spark, [dict(zip(["ref_id", *SCOPE_COLUMNS, "timestamp_extraction"], r)) for r in rows])

    old = table([
        ("replaced", "f", None, "b", "010124-101500"),
        ("replaced", "f", "", "b", "010124 101500"),
        ("other body", "f", "", "c", "010124-101500"),
        ("other time", "f", "", "b", "010124-101501"),
        ("no time", "f", "", "b", "bad"),
        ("no time", "f", "", "b", "bad"),
        ("no time", "f", "", "b", None),
    ])
    new = table([("new", "f", "", "b", "010124T101500"), ("new", "f", "", "b", "010124T101500"), ("new, no time", "f", "", "b", "bad")])
    loaded = replace_runs(old, new)
    assert loaded.columns == EXTRACT_COLUMNS
    assert Counter(r.ref_id for r in loaded.collect()) == {"new": 2, "other body": 1, "other time": 1, "no time": 3}
    assert counted(replace_runs(loaded, new)) == counted(loaded)
    assert counted(replace_runs(old, new.limit(0))) == counted(old)


def test_a_stopped_load_can_be_repeated(spark, sf0001):
    lines, parsed = jobs.lines_table(spark, sf0001), jobs.csv_extract(spark, sf0001)
    with_time = F.col("t").isNotNull()
    timed = parsed.withColumn("t", extraction_time("timestamp_extraction"))
    run = lambda r: (*[r[c] or "" for c in SCOPE_COLUMNS], r.t)
    runs = {run(r) for r in timed.filter(with_time).collect()}
    before = jobs.extract_table(spark, sf0001).withColumn("t", extraction_time("timestamp_extraction")).collect()
    want = Counter(tuple(r)[:-1] for r in before if r.t is None or run(r) not in runs) + counted(timed.filter(with_time).drop("t"))

    targets = jobs.load_targets(spark, sf0001)
    whole = counted(spark.table(targets.table))
    for stop in ("bad_lines", "bad_times"):
        load_extract_lines(spark, lines, targets, stop_after=stop)
        assert counted(spark.table(targets.table)) == whole
    for _ in range(2):
        load_extract_lines(spark, lines, targets)
        assert counted(spark.table(targets.table)) == want
        assert spark.read.orc(targets.bad_times).count() == timed.filter(~with_time).count()
        assert spark.read.orc(targets.bad_lines).count() == jobs.csv_line_quarantine(spark, sf0001).count()


def test_a_stop_while_writing_leaves_the_table(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/first")
    spark.catalog.createTable("kept_numbers", f"{scratch}/first", "parquet")
    with pytest.raises(Exception, match="stopped"):
        catalog.replace_rows(spark, "kept_numbers", spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id")), scratch)
    assert spark.table("kept_numbers").count() == 5
    catalog.replace_rows(spark, "kept_numbers", spark.table("kept_numbers").filter("id > 1"), scratch)
    assert sorted(r.id for r in spark.table("kept_numbers").collect()) == [2, 3, 4]
    spark.sql("DROP TABLE kept_numbers")


def test_merging_twice_changes_nothing(spark, sf0001, scratch):
    history.history_latest(jobs.history_table(spark, sf0001)).write.orc(f"{scratch}/first")
    target = spark.read.orc(f"{scratch}/first")
    batch = parts_table(jobs.extract_table(spark, sf0001), jobs.RUN_TS).cache()
    once = history.upsert_by_id(target, batch)
    assert counted(history.upsert_by_id(once, batch)) == counted(once)
    assert counted(jobs.parts_upsert_merge(spark, sf0001)) == counted(once)
    assert once.count() == once.select("id").distinct().count()


def test_each_rebuilt_batch_equals_the_parts_job_of_its_time(spark, sf0001):
    extract, published = jobs.extract_table(spark, sf0001), jobs.history_table(spark, sf0001)
    rebuilt = jobs.parts_history_backfill(spark, sf0001).cache()
    assert rebuilt.columns == PARTS_COLUMNS
    runs = [r[0] for r in published.select("processingDate").distinct().orderBy("processingDate").collect()]
    assert rebuilt.select("processingDate").distinct().count() <= len(runs)
    rest = [c for c in PARTS_COLUMNS if c != "processingDate"]
    sizes = set()
    for run in runs[::5] + runs[-1:]:
        seen = extract.filter(extraction_time("timestamp_extraction") <= history_time(F.lit(run)))
        want = counted(parts_table(seen, "2000-01-01 00:00:00").select(*rest))
        assert counted(rebuilt.filter(F.col("processingDate") == run).select(*rest)) == want
        sizes.add(len(want))
    assert len(sizes) > 1


def test_history_of_a_changing_tree(spark):
    # Made-up tree: the part is published with what its ancestors said at the time of each run.
    def row(p, code, time, discipline="ASM", parent="ASM", ref=None):
        return {"physical_instance_path": path(p), "ref_id": ref or p[-1] * 10, "ref_e_gfe": code, "timestamp_extraction": time,
                "ref_v_custodiscipline": discipline, "refinst_e_parenttype": parent}

    extract = extract_rows(spark, [
        row("A", "12", "010124-000000", parent=""),
        row("A/B/C", "99", "020124-000000", "OCI"),
        row("A/B", "XX-", "100124-000000"),
        row("A/B", "07", "200124-000000"),
        row("A/B", "55", "bad"),
        row("A/B/C", "98", "300124-000000", "MEC"),
    ])
    times = ["2023-12-01 00:00:00", "2024-01-05 00:00:00.0", "2024-01-10 00:00:00", "2024-01-25 00:00:00", "2024-02-25 00:00:00.00", "never"]
    published = spark.createDataFrame([(t,) for t in times * 2], "processingDate string")
    rows = {r.processingDate: (r.GFE, r.ociInd) for r in backfilled_history(extract, published).collect()}
    # B has no row, then an invalid code, then a valid one; the smaller row of C, without a discipline to publish, comes last.
    assert rows == {times[1]: ("0", "0"), times[2]: ("12", "0"), times[3]: ("7", "0")}
    assert backfilled_history(extract, published.limit(0)).count() == 0


def test_rebuilt_batches_choose_copies_by_all_columns(spark):
    # Made-up copies of five paths, extracted on different days: targets and others, with and without the same id and code.
    def row(p, day, **other):
        base = {"physical_instance_path": path(p), "ref_id": p[-1] * 10, "ref_v_custodiscipline": "ASM", "refinst_e_parenttype": "ASM"}
        return base | {"timestamp_extraction": f"{day:02d}0124-000000"} | other

    target = {"ref_v_custodiscipline": "OCI"}
    extract = extract_rows(spark, [
        row("A", 1, ref_e_gfe="10", ref_maturity="1"), row("A", 9, ref_e_gfe="10", ref_maturity="0"),
        row("A/B", 1, ref_maturity="2", **target), row("A/B", 5, ref_maturity="1"), row("A/B", 9, ref_maturity="0", **target),
        row("A/C", 1, ref_maturity="2", ref_e_gfe="20"), row("A/C", 5, ref_maturity="1", ref_e_gfe="30"), row("A/C", 9, ref_maturity=None, ref_e_gfe=None),
        row("A/C/D", 1, ref_maturity="1", **target), row("A/C/D", 5, ref_maturity=None, **target), row("A/C/D", 5, ref_maturity=None, **target),
        row("A/C/E", 1, ref_id=None, **target), row("A/C/E", 5, **target), row("E", 1, physical_instance_path=None, **target),
    ])
    runs = [f"2024-01-{day:02d} 12:00:00" for day in (1, 5, 9)]
    rebuilt = backfilled_history(extract, spark.createDataFrame([(r,) for r in runs], "processingDate string"))
    want = [parts_table(extract.filter(extraction_time("timestamp_extraction") <= history_time(F.lit(r))), r) for r in runs]
    assert counted(rebuilt) == sum(map(counted, want), Counter())
    assert {r.GFE for r in rebuilt.filter(F.col("id") == path("A/C/D")).collect()} == {"20", "30", "10"}


def test_small_zones_keep_their_own_code(spark):
    # Made-up nodes: 30 zones with one to four coded parts each, beside a large zone with another code.
    rows = [{"physical_instance_path": f"big{i}", "refinst_e_arch_zone": "big", "ref_e_gfe": "ZZ"} for i in range(200)]
    for zone in range(30):
        rows += [{"physical_instance_path": f"z{zone}n{i}", "refinst_e_arch_zone": f"z{zone}", "ref_e_gfe": f"{zone:02d}"} for i in range(1 + zone % 4)]
        rows.append({"physical_instance_path": f"z{zone}", "refinst_e_arch_zone": f"z{zone}", "ref_e_gfe": None})
    found = {r[0]: r[1] for r in learning.predict_missing_codes(extract_rows(spark, rows)).collect()}
    assert found == {f"z{zone}": f"{zone:02d}" for zone in range(30)}
