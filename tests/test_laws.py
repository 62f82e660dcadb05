"""Approximate, sampled and learnt results checked against their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from bomflow import jobs
from bomflow.functions.paths import depth
from bomflow.operators import learning, sketches
from bomflow.plans import parts as parts_plan


def test_approx_distinct_within_five_percent(spark, sf0001):
    extract = jobs.extract_table(spark, sf0001)
    exact = {tuple(r[:3]): r[3] for r in extract.groupBy("filter_name", "family_name", "body_name").agg(F.countDistinct("ref_id")).collect()}
    approx = {tuple(r[:3]): r[3] for r in jobs.approx_distinct_refs_per_scope(spark, sf0001).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_depth_quantile_rank_error(spark, sf0001):
    nodes = jobs.nodes_of(spark, sf0001)
    depths = {}
    for r in nodes.select(F.substring(F.substring_index("physical_instance_path", "/", 1), 1, 10).alias("k"),
                          depth("physical_instance_path").alias("d")).collect():
        depths.setdefault(r["k"], []).append(r["d"])
    for r in jobs.approx_path_depth_quantiles(spark, sf0001).collect():
        values = depths[r["root_key"]]
        n = len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert got in values
            # With tied depths the rank of a value is an interval: from the nodes below it to those at or below.
            below = sum(1 for v in values if v < got)
            at_or_below = sum(1 for v in values if v <= got)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_heavy_hitters(spark, sf0001):
    extract = jobs.extract_table(spark, sf0001)
    n = extract.count()
    counts = {r[0]: r[1] for r in extract.groupBy("ref_id").count().collect() if r[0] is not None}
    got = {r[0]: r[1] for r in sketches.heavy_hitter_refs(extract).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(got[k] - counts[k]) <= 0.001 * n for k in got)


def test_stratified_sample(spark, sf0001):
    parts = parts_plan.parts_table(jobs.extract_table(spark, sf0001), jobs.RUN_TS)
    full = {r[0]: r[1] for r in parts.groupBy("ociInd").count().collect()}
    for f in (0.3, 0.7):
        sample = sketches.stratified_sample(parts, "id", f, 11)
        again = sketches.stratified_sample(parts.repartition(3), "id", f, 11)
        assert sorted(r[0] for r in sample.select("id").collect()) == sorted(r[0] for r in again.select("id").collect())
        kept = {r[0]: r[1] for r in sample.groupBy("ociInd").count().collect()}
        for k, n in full.items():
            assert abs(kept.get(k, 0) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert sketches.stratified_sample(parts, "id", 1.0, 3).count() == parts.count()


def test_predicted_codes_beat_zone_majority(spark, sf0001):
    """Hold out a fifth of the labelled nodes (by a hash of the path) and compare with the zone-majority guess."""
    nodes = jobs.nodes_of(spark, sf0001)
    labelled = learning.featurize(nodes).filter("labelled")
    fold = learning._fold(F.col("physical_instance_path"), 99)
    held = labelled.filter(fold < 0.2).select("physical_instance_path", "refinst_e_arch_zone", "ref_e_gfe")
    train = labelled.filter(fold >= 0.2)
    # The model sees the held-out nodes without their codes.
    blinded = nodes.join(held.select("physical_instance_path"), "physical_instance_path", "left_anti").unionByName(
        nodes.join(held.select("physical_instance_path"), "physical_instance_path", "left_semi")
        .withColumn("ref_e_gfe", F.lit(None).cast("string"))
    )
    preds = {r[0]: (r[1], r[2]) for r in learning.predict_missing_codes(blinded).collect()}
    counts = {}
    for r in train.groupBy("refinst_e_arch_zone", "ref_e_gfe").count().collect():
        counts.setdefault(r[0], []).append((-r[2], r[1]))
    zone_major = {z: min(c)[1] for z, c in counts.items()}
    truth = held.collect()
    acc = sum(preds[r[0]][0] == r[2] for r in truth) / len(truth)
    base = sum(zone_major.get(r[1]) == r[2] for r in truth) / len(truth)
    assert acc >= base
    assert all(0.0 <= conf <= 1.0 for _, conf in preds.values())
    seen = {r[0] for r in train.select("ref_e_gfe").distinct().collect()}
    assert {code for code, _ in preds.values()} <= seen
