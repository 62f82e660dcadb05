"""Text analysis of configuration expressions and part designations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomflow.schemas import INHERITED_CONFIG, LOCAL_CONFIG, PATH, REF_ID

# A banner in any case or spacing starts a new expression group.
_BANNER_ANY_CASE = r"(?i)===\s*configuration\s*==="
# One term: an optional connective, then key, comparison operator and value. A value may be quoted,
# or a list in parentheses after IN.
_TERM = (
    r"(?i)(?:\b((?:AND|OR)(?:\s+NOT)?|NOT)\b)?[\s(]*([\p{L}\p{N}_]+)\s*"
    r"(<=|>=|!=|<>|=|<|>|\bIN\b)\s*('[^']*'|\"[^\"]*\"|\([^()]*\)|[\p{L}\p{N}_.+\-]+)"
)


def config_expression_terms(nodes: DataFrame) -> DataFrame:
    """(key, value, operator) terms of both configuration texts of every node.

    Each banner opens an expression group; within a group, terms are numbered
    from 1 and carry the connective that precedes them (null for the first; 'AND NOT' is one).
    Text that is no term comes as one more row per group, in ``value``, with a null key.
    Each row is parsed on its own, so the job needs no shuffle.
    Parsing is done with built-in regular expressions, row by row on executors.
    """
    sources = F.array(
        F.struct(F.lit("inherited").alias("source"), F.col(INHERITED_CONFIG).alias("text")),
        F.struct(F.lit("local").alias("source"), F.col(LOCAL_CONFIG).alias("text")),
    )
    texts = nodes.select(PATH, F.explode(sources).alias("s")).select(PATH, "s.source", "s.text").filter(F.col("text").isNotNull())
    groups = texts.select(PATH, "source", F.posexplode(F.split("text", _BANNER_ANY_CASE)).alias("g", "expr"))
    groups = groups.filter(F.trim("expr") != "")
    pattern = F.lit(_TERM)
    terms = groups.select(
        PATH, "source", "g",
        F.arrays_zip(
            F.regexp_extract_all("expr", pattern, 1).alias("connective"),
            F.regexp_extract_all("expr", pattern, 2).alias("key"),
            F.regexp_extract_all("expr", pattern, 3).alias("operator"),
            F.regexp_extract_all("expr", pattern, 4).alias("value"),
        ).alias("t"),
        F.trim(F.regexp_replace(F.regexp_replace("expr", pattern, F.lit(" ")), r"[\s()]+", " ")).alias("rest"),
    )
    other = F.struct(
        F.lit("").alias("connective"), F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("operator"), F.col("rest").alias("value")
    )
    terms = terms.withColumn("t", F.when(F.col("rest") != "", F.concat("t", F.array(other))).otherwise(F.col("t")))
    exploded = terms.select(PATH, "source", "g", F.posexplode("t").alias("i", "term"))
    # expression_index is the piece's position after splitting on banners: 0 is text before any banner.
    return exploded.select(
        PATH,
        "source",
        F.col("g").cast("int").alias("expression_index"),
        (F.col("i") + 1).cast("int").alias("term_index"),
        F.col("term.key").alias("key"),
        F.col("term.value").alias("value"),
        F.col("term.operator").alias("operator"),
        F.when(F.col("term.connective") != "", F.regexp_replace(F.upper("term.connective"), r"\s+", " ")).alias("connective"),
    )


# Accented capitals and small letters with their base letters (Latin-1 and French letters).
_ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿŒœÆæ"
_BASE = "AAAAAACEEEEIIIINOOOOOUUUUYaaaaaaceeeeiiiinooooouuuuyyOoAa"


def designation_key(c: Column) -> Column:
    """Normalised designation ('' for null): accents removed (composed or combining), upper case, words sorted."""
    no_marks = F.regexp_replace(F.coalesce(c, F.lit("")), r"\p{M}+", "")
    plain = F.upper(F.translate(no_marks, _ACCENTED, _BASE))
    words = F.filter(F.split(F.regexp_replace(plain, r"[^A-Z0-9]+", " "), " "), lambda w: w != "")
    return F.array_join(F.array_sort(F.array_distinct(words)), " ")


def designation_clusters(extract: DataFrame, min_ids: int = 2) -> DataFrame:
    """Part ids grouped by normalised English and French designations, over all extract rows.

    Each distinct (ref_id, designation key) is one member; clusters with at
    least ``min_ids`` distinct ids are reported, one row per member, so the
    output grows with the members and never with pairs of them.  The
    placeholder id takes part: a placeholder in a real part's cluster shows
    which part those occurrences most likely are.  ``n_nodes`` counts the rows.
    """
    keyed = extract.filter(F.col(REF_ID).isNotNull()).select(
        REF_ID,
        designation_key(F.col("ref_e_description_uk")).alias("en_key"),
        designation_key(F.col("ref_e_name")).alias("fr_key"),
    ).filter((F.col("en_key") != "") | (F.col("fr_key") != ""))
    members = keyed.groupBy("en_key", "fr_key", REF_ID).agg(F.count(F.lit(1)).cast("long").alias("n_nodes"))
    sizes = members.groupBy("en_key", "fr_key").agg(
        F.count(F.lit(1)).cast("long").alias("n_ids"), F.min(REF_ID).alias("cluster_id")
    ).filter(F.col("n_ids") >= min_ids)
    return members.join(sizes, ["en_key", "fr_key"], "inner").select(
        "cluster_id", REF_ID, "en_key", "fr_key", "n_ids", "n_nodes"
    )
