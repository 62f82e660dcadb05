"""Token ids against the tokenizers library, and exact round trips through files and sequences."""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bomflow.llm import grammar, jobs
from bomflow.llm.bpe import bpe_decode, bpe_encode
from bomflow.llm.chunks import ChunkEncoder, library_encoder
from bomflow.llm.packing import pack, pack_documents

from .conftest import TEXTS


library = lru_cache(Tokenizer.from_file)


def library_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    return [e.ids for e in library(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_segment_tree_equals_library(spark, documents, tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    rows = documents.select("text", bpe_encode(F.col("text"), path).alias("ids"))
    rows = rows.select("text", "ids", bpe_decode(F.col("ids"), path).alias("decoded")).collect()
    assert len(rows) == len(TEXTS)
    for row, want in zip(rows, library_ids(path, [r.text for r in rows]), strict=True):
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_round_trip_of_a_table(spark, data_dir, tokenizers_dir):
    folder, path = os.path.join(data_dir, "sf0.001"), f"{tokenizers_dir}/word_bpe_49k.json"
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    library, ids = Tokenizer.from_file(path), library_ids(path, list(texts.values()))
    digest = lambda b: hashlib.sha256(b).hexdigest()
    want = {
        (doc, len(i), digest(np.array(i, "<u4").tobytes()), digest(library.decode(i, skip_special_tokens=False).encode()))
        for doc, i in zip(texts, ids, strict=True)
    }
    assert set(map(tuple, jobs.bpe_round_trip(spark, folder).collect())) == want


def test_remembered_chunks_are_bounded():
    encoder = ChunkEncoder(lambda chunks: [b"1234"] * len(chunks), remembered=50)
    for i in range(30):
        ids, _ = encoder.encode(pa.array([" ".join(f"w{i * 7 + j}" for j in range(70))]))
        assert len(ids) == 70 and len(encoder._young) <= 50 and len(encoder._old) <= 50


def test_a_word_is_encoded_once_whatever_stands_around_it():
    encoded = []
    encoder = ChunkEncoder(lambda chunks: encoded.extend(chunks) or [b"1234"] * len(chunks))
    encoder.encode(pa.array([" été là, été. là été! été là là"]))
    encoder.encode(pa.array([" là été, été"]))
    assert sorted(encoded) == sorted([" été", " là", ",", ".", "!"])


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("aZéßŁ×÷ \n\u00a0\u2028\u3000.,'s*%\"(1ʔ\u0301") | st.characters(exclude_categories=["Cs"]), max_size=30))
def test_chunks_have_the_ids_of_the_whole_text(tokenizers_dir, text):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = f"{tokenizers_dir}/{name}"
        assert library_encoder(path).encode(pa.array([text]))[0].tolist() == library_ids(path, [text])[0]


def test_null_ids_decode_to_nothing(spark, tokenizers_dir):
    rows = spark.createDataFrame([(None,), (b"",)], "ids binary").select(bpe_decode(F.col("ids"), f"{tokenizers_dir}/word_bpe_49k.json"))
    assert [r[0] for r in rows.collect()] == ["", ""]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=200), st.lists(st.integers(0, 200), max_size=5))
def test_grammar_expands_to_its_input(ids, cuts):
    ends = np.array(sorted({min(c, len(ids)) for c in cuts} | {len(ids)}))
    symbols, last, rules = grammar.compress(np.array(ids, np.uint32), ends)
    assert grammar.expand(symbols, rules).tolist() == ids
    sizes = np.array([len(grammar.expand(np.array([grammar.FIRST_SYMBOL + r]), rules)) for r in range(len(rules))])
    assert grammar.expansion_lengths(rules).tolist() == sizes.tolist()
    assert last.sum() == len(set(ends[ends > 0]))
    for left, right in {p for p, end in zip(zip(symbols[:-1], symbols[1:]), last[:-1]) if not end}:
        found = at = 0
        while at < len(symbols) - 1:
            hit = symbols[at] == left and symbols[at + 1] == right and not last[at]
            found, at = found + hit, at + 1 + hit
        assert found < grammar.LEAST_COUNT


def test_repeats_are_compressed():
    ids = np.tile(np.arange(50, dtype=np.uint32), 200)
    symbols, _, rules = grammar.compress(ids, np.array([len(ids)]))
    assert len(symbols) + 2 * len(rules) < len(ids) / 20


def test_token_files_round_trip(spark, documents, no_documents, tokenizers_dir, scratch, monkeypatch):
    monkeypatch.setattr(grammar, "BLOCK_IDS", 500)
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    grammar.write_token_files(documents, f"{scratch}/files", path, end_id=1)
    ordered = sorted(TEXTS, key=lambda r: (r[0], r[1] or ""))
    start, want = 0, []
    for (doc, _), ids in zip(ordered, library_ids(path, [t for _, t in ordered]), strict=True):
        want.append((doc, start, [*ids, 1]))
        start += len(ids) + 1
    rows = grammar.read_token_files(spark, f"{scratch}/files").collect()
    assert sorted((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == want
    block = max(spark.read.parquet(f"{scratch}/files/blocks").collect(), key=lambda r: r.n_ids)
    block = grammar.Block(block.asDict())
    whole = block.ids(len(block.sizes) - 1)
    for a, b in ((0, 1), (3, 4), (10, 400), (17, 10**9)):
        assert np.array_equal(block.ids(len(block.sizes) - 1, a, b), whole[a:b])
    grammar.write_token_files(no_documents, f"{scratch}/none", path, end_id=1)
    assert grammar.read_token_files(spark, f"{scratch}/none").count() == 0


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(1, 5000), max_size=60))
def test_packing_covers_every_token_once(sizes):
    sequences = pack(sizes)
    for sequence in sequences:
        length = sum(p[2] for p in sequence)
        assert length & (length - 1) == 0 and length <= 2048
    pieces = sorted(p for s in sequences for p in s)
    covered = [(doc, at) for doc, first, n in pieces for at in range(first, first + n)]
    assert covered == [(doc, at) for doc, size in enumerate(sizes) for at in range(size)]


def test_packed_documents(spark, documents, no_documents, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    rows = pack_documents(documents.filter("doc_id <> 8"), path, end_id=1).collect()
    texts = dict(TEXTS)
    for doc in {r.doc_id for r in rows}:
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*library_ids(path, [texts[doc]])[0], 1]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist()
    for number in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == number), key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist()
        assert sum(r.length for r in own) == own[0].sequence_length
    assert len({r.doc_id for r in rows}) == len(texts) - 1
    assert pack_documents(no_documents, path, end_id=1).count() == 0


def test_no_texts(no_documents, tokenizers_dir):
    assert no_documents.select(bpe_encode(F.col("text"), f"{tokenizers_dir}/word_bpe_49k.json")).collect() == []
