"""Prepare a text corpus for training, stage by stage.

Every stage takes (spark, docs, folder), where ``docs`` is what the stage before it kept and
``folder`` holds the labelled examples. Its result is written as Parquet and read again as the next
stage's documents, so a failure repeats one stage only. All stages but the last return the columns
of their documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomflow.llm import exact_dedup, jobs, near_dedup, packing, quality
from bomflow.session import fresh_work_dir


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``kept``; of rows equal in id and text, one."""
    ids = kept.select(F.col("doc_id").alias("kept_id")).distinct()
    found = docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")
    return found.dropDuplicates(["doc_id", "text"])


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. An empty text is scored as any other."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    examples = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    model = quality.train_quality(examples, labels)
    return docs.filter(quality.quality_score(F.col("text"), model) >= jobs.QUALITY_CUT)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts keep the one with the smallest id."""
    return _only(docs, exact_dedup.exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of documents alike in 80 % of their runs of five words keep the one with the smallest id."""
    return _only(docs, near_dedup.near_duplicates(docs, width=5, threshold=0.8).filter("kept"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"), jobs.END_ID)


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        out = fresh_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
