"""Proposing own codes for nodes that lack a valid one.

The model is a back-off table of majority labels learnt with grouped counts:
the most specific feature combination seen often enough in training decides,
falling back to coarser ones (zone, then everything).  Which chain to use is
chosen on a validation split of the labelled nodes, so the model never does
worse there than the zone-majority chain it can always fall back to.  Training
and scoring are joins and aggregations; no row leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomflow.functions.codes import is_valid_code
from bomflow.functions.paths import depth
from bomflow.operators.relational import null_safe_join
from bomflow.schemas import CODE, DISCIPLINE, PARENT_TYPE, PATH, ZONE
from bomflow.session import materialised

FEATURES = [ZONE, "refinst_e_gen_prt_cod", DISCIPLINE, PARENT_TYPE, "depth"]
# Back-off chains, most specific level first; each level is a list of feature columns.
CHAINS = {
    "full": [FEATURES, [ZONE, "refinst_e_gen_prt_cod"], [ZONE, DISCIPLINE, "depth"], [ZONE], []],
    "zone_pg": [[ZONE, "refinst_e_gen_prt_cod"], [ZONE], []],
    "zone_structure": [[ZONE, DISCIPLINE, PARENT_TYPE, "depth"], [ZONE], []],
    "zone": [[ZONE], []],
}


def _fold(path: Column, seed: int) -> Column:
    """A pseudo-random number in [0, 1) from the path alone, independent of the features."""
    return F.xxhash64(path, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def featurize(nodes: DataFrame) -> DataFrame:
    """Nodes with the model features, the label (a valid own code) and a labelled flag."""
    return nodes.select(
        PATH, ZONE, "refinst_e_gen_prt_cod", DISCIPLINE, PARENT_TYPE,
        depth(PATH).cast("int").alias("depth"),
        is_valid_code(CODE).alias("labelled"),
        CODE,
    )


def _level_table(train: DataFrame, keys: Sequence[str], level: int, min_support: int) -> DataFrame:
    """Majority label per feature combination (ties to the smallest code) with its share and support."""
    per_label = train.groupBy(*keys, CODE).agg(F.count(F.lit(1)).alias("n"))
    best = per_label.groupBy(*keys).agg(
        F.min(F.struct(F.negative("n").alias("neg"), F.col(CODE).alias("code"))).alias("_top"),
        F.sum("n").alias("support"),
    )
    return best.filter(F.col("support") >= min_support).select(
        *keys,
        F.col("_top.code").alias(f"_code{level}"),
        (-F.col("_top.neg") / F.col("support")).cast("double").alias(f"_conf{level}"),
    )


def _predict(train: DataFrame, rows: DataFrame, chain: list[list[str]], min_support: int) -> DataFrame:
    """``rows`` with predicted_code and confidence from the first level of ``chain`` that has support.

    ``min_support`` holds for combinations of features. The zone alone always decides before the
    last level does, however few labelled nodes it has. The last, empty level is the global majority: one scalar, applied as a literal.
    """
    out = rows
    for level, keys in enumerate(chain):
        if keys:
            out = null_safe_join(out, _level_table(train, keys, level, 1 if keys == [ZONE] else min_support), keys, "left")
        else:
            top = _level_table(train, [], level, 1).first()
            code = top[f"_code{level}"] if top else None
            conf = top[f"_conf{level}"] if top else None
            out = out.withColumn(f"_code{level}", F.lit(code).cast("string")).withColumn(
                f"_conf{level}", F.lit(conf).cast("double")
            )
    codes = [F.col(f"_code{i}") for i in range(len(chain))]
    confs = [F.when(F.col(f"_code{i}").isNotNull(), F.col(f"_conf{i}")) for i in range(len(chain))]
    return out.withColumn("predicted_code", F.coalesce(*codes)).withColumn("confidence", F.coalesce(*confs)).drop(
        *[f"_code{i}" for i in range(len(chain))], *[f"_conf{i}" for i in range(len(chain))]
    )


def _accuracy(train: DataFrame, held: DataFrame, chain: list[list[str]], min_support: int) -> float:
    scored = _predict(train, held, chain, min_support)
    row = scored.agg(F.avg((F.col("predicted_code") == F.col(CODE)).cast("double")).alias("acc")).first()
    return float(row["acc"] or 0.0)


def predict_missing_codes(nodes: DataFrame, min_support: int = 5, seed: int = 7) -> DataFrame:
    """For each node without a valid own code: a proposed code seen in training and its confidence.

    The chain is picked by accuracy on a validation fifth of the labelled nodes
    (ties favour the zone chain); the picked chain is then retrained on all
    labelled nodes.  One small aggregate action per candidate chain.
    """
    data = materialised(featurize(nodes), "code-features")
    labelled = data.filter("labelled")
    fold = _fold(F.col(PATH), seed)
    train, valid = labelled.filter(fold >= 0.2), labelled.filter(fold < 0.2)
    best_name, best_acc = "zone", _accuracy(train, valid, CHAINS["zone"], min_support)
    for name, chain in CHAINS.items():
        if name == "zone":
            continue
        acc = _accuracy(train, valid, chain, min_support)
        if acc > best_acc:
            best_name, best_acc = name, acc
    unlabelled = data.filter(~F.col("labelled"))
    scored = _predict(labelled, unlabelled, CHAINS[best_name], min_support)
    return scored.select(PATH, "predicted_code", F.col("confidence").cast("double").alias("confidence"))
