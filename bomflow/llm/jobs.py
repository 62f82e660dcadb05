"""One function (spark, folder) per corpus job; each reads the Parquet tables it needs from the folder.

Tokenizer files are taken from the folder that the TOKENIZER_DIR environment variable names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bomflow.llm import ann, bpe, chat, divergence, exact_dedup, grammar, lattice_lm, mixing, near_dedup, packing, quality, sharding
from bomflow.operators.relational import add_row_index
from bomflow.session import fresh_work_dir

# The id written after every document.
END_ID = 1

# Documents that score below this are of low quality.
QUALITY_CUT = 0.3

SHARDS = [f"shard-{i:03d}" for i in range(64)]

# The sources' weights in the training mix, in turn, and the mix's size as a share of the corpus.
MIX_WEIGHTS = [3, 1, 2]
MIX_SHARE = 1.5


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(doc_id: str = "doc_id") -> Column:
    """One of five folds, fixed by the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of word pairs have a Jaccard similarity of 0.8 or more; the smallest id of a group is kept."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), width=2, threshold=0.8)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    coded = bpe.bpe_round_trip(F.col("text"), tokenizer_file("word_bpe_49k.json"))
    return _table(spark, folder, "documents").select("doc_id", coded.alias("coded")).select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations as prefix trees and read them back; digests of the turns and of the text under the loss mask."""
    spark, file = turns.sparkSession, tokenizer_file("byte_bpe_50k.json")
    folder = fresh_work_dir(spark, "conversation-trees")
    chat.conversation_trees(turns, file).write.parquet(folder)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chat.read_conversations(spark.read.parquet(folder), file).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model of the labelled documents outside fold 0."""
    docs, held_out = _table(spark, folder, "documents"), _fold() == 0
    model = quality.train_quality(docs, _table(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_CUT).cast("int"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as compressed files and read them back; each document's place and checksum."""
    out = fresh_work_dir(spark, "token-files")
    grammar.write_token_files(_table(spark, folder, "documents"), out, tokenizer_file("word_bpe_49k.json"), END_ID)
    return grammar.read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with equal texts; the largest id of a group is kept."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"), keep="max")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal the documents over 64 shards by id."""
    return sharding.assign_shards(_table(spark, folder, "documents"), SHARDS, F.col("doc_id"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector."""
    return ann.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a language model of the documents outside fold 1."""
    docs = _table(spark, folder, "documents")
    return lattice_lm.score_texts(docs, _fold() != 1, tokenizer_file("piece_bpe_32k.model"), kind="lang")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences; each piece's place and checksum."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_length", "step_id"
    )


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 1.5 times the corpus takes of each document; the sources weigh 3, 1 and 2 in turn, by name, and at most count double."""
    docs = _table(spark, folder, "documents")
    named = docs.select("source", F.col("source").isNull().alias("unnamed")).distinct()
    turn = F.element_at(F.array(*map(F.lit, MIX_WEIGHTS)), (F.col("turn") % len(MIX_WEIGHTS) + 1).cast("int"))
    weights = add_row_index(named, ["unnamed", "source"], "turn").select("source", turn.alias("weight"))
    mixed = mixing.mix_sources(docs, weights, share=MIX_SHARE, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
