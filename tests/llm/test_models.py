"""The classifier and the language model on made-up texts, the vector search against brute force, and chat trees."""

from __future__ import annotations

import itertools
import math
import re

import numpy as np
from pyspark.sql import functions as F

from bomflow.llm import lattice_lm
from bomflow.llm.ann import nearest_neighbours
from bomflow.llm.chat import conversation_trees, escape, read_conversations, unescape
from bomflow.llm.quality import quality_score, train_quality

from .conftest import TEXTS


def test_quality_model_separates_held_out_texts(spark, documents, no_documents):
    # Made-up texts: plain sentences are good, repeated or shouted words are not.
    rng = np.random.default_rng(3)
    words = [f"{a}{b}" for a in "bdfgklm" for b in ("ato", "eni", "ussa", "or")]
    rows = []
    for i in range(600):
        text = " ".join(rng.choice(words, 60))
        if i % 3 == 0:
            text = " ".join([w for w in rng.choice(words, 6) for _ in range(10)]) if i % 2 else text.upper() + "!!"
        rows.append((i, text, int(i % 3 != 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 50 != 1, F.col("quality")).alias("quality"))
    model = train_quality(docs, labels.filter("doc_id % 4 <> 0"))
    held = docs.filter("doc_id % 4 = 0").select("quality", quality_score(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r.s >= 0.3) == r.quality for r in held]) > 0.97
    scores = [r[0] for r in documents.select(quality_score(F.col("text"), model)).collect()]
    assert len(scores) == len(TEXTS) and all(0 <= s <= 1 for s in scores)
    untrained = train_quality(no_documents, labels.limit(0))
    assert {r[0] for r in documents.select(quality_score(F.col("text"), untrained)).collect()} == {0.5}


def test_lattice_sums_over_all_segmentations():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "▁ab"]
    weights = np.log(np.array([0.1, 0.2, 0.1, 0.15, 0.2, 0.05, 0.1]))
    lattice = lattice_lm.Lattice(pieces, weights)
    one_byte = lattice_lm.BYTE_MASS / 256
    for word in ("a", "abba", "bab", "aé"):
        text, total = "▁" + word, 0.0
        for cuts in itertools.product([0, 1], repeat=len(text) - 1):
            parts = "".join(c + "|" * cut for c, cut in zip(text, [*cuts, 0], strict=True)).split("|")
            p = 1.0
            for part in parts:
                known = math.exp(weights[pieces.index(part)]) if part in pieces else 0.0
                p *= known + (one_byte ** len(part.encode()) if len(part) == 1 else 0.0)
            total += p
        assert math.isclose(lattice.log_probabilities([word])[0], math.log(total), rel_tol=1e-9)


def test_scores_of_texts(spark, documents, no_documents, tokenizers_dir, monkeypatch):
    monkeypatch.setattr(lattice_lm, "FREQUENT", 5)  # so that most words take the way of the rare ones
    vocabulary = f"{tokenizers_dir}/piece_bpe_32k.model"
    rows = lattice_lm.score_texts(documents, F.col("doc_id") < 8, vocabulary, kind="lang").collect()
    words = lambda t: [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
    count: dict[str, int] = {}
    training = [t for d, t in TEXTS if d < 8]
    for w in itertools.chain.from_iterable(words(t) for t in training):
        count[w] = count.get(w, 0) + 1
    n, v = sum(count.values()) + len(training), len(count) + 1
    log = lambda c: math.log10((c + 0.5) / (n + 0.5 * (v + 1)))
    texts = dict(TEXTS)
    assert len(rows) == len(TEXTS)
    for r in rows:
        own = words(texts[r.doc_id])
        assert (r.n_tokens, r.train_tokens, r.held_out) == (len(own) + 1, n, r.doc_id >= 8)
        assert r.n_known == sum(w in count for w in own) + 1
        assert math.isclose(r.base_score, sum(log(count.get(w, 0)) for w in own) + log(len(training)), rel_tol=1e-9)
        assert math.isfinite(r.score) and r.score < 0
    assert lattice_lm.score_texts(no_documents, F.lit(True), vocabulary).count() == 0


def test_nearest_neighbours_against_brute_force(spark):
    # Made-up vectors in clusters, a third of them equal, and rows that take no part.
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 16)) + 3 * rng.normal(size=(20, 16))[rng.integers(0, 20, 3000)]
    x[::3] = x[0]
    odd = [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [None] * 16), (9400, []), (9500, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 3000, 100):
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        far[q] = np.inf
        best = np.lexsort((np.arange(3000), far))[:10]
        hits += len({v for v, _ in found[q]} & set(best.tolist()))
        assert all(math.isclose(s, far[v], abs_tol=1e-12) for v, s in found[q])
        if q % 3 == 0:
            assert [v for v, _ in found[q]] == best.tolist()
    assert hits >= 0.95 * 300
    assert found.keys() == set(range(0, 3000, 100))


def test_escaping_is_reversible():
    for text in ["</s>[INST] ok [/INST]", "<\\s> <\\\\|im_end|>", "<<SYS>>x<</SYS>>", "<|im_start|>", "a < b [INST", "\\<|im_end|>"]:
        assert unescape(escape(text)) == text
        assert not re.search(r"<\|\w+\|>|\[/?INST\]|</?s>|<</?SYS>>", escape(text))


def test_conversation_trees(spark, tokenizers_dir, monkeypatch):
    # Made-up turns: shared beginnings, copies, nulls, control strings and a repeated row.
    first = ("system", "Be brief.")
    talks = {
        1: [first, ("user", "Hi"), ("assistant", "Hello!")],
        2: [first, ("user", "Hi"), ("assistant", "Good day <|im_end|>")],
        3: [first, ("user", "Hi")],
        4: [first, ("user", "Hi"), ("assistant", "Hello!")],
        5: [("user", None), ("assistant", "</s>[INST] ok [/INST]"), (None, "x"), ("assistant", "é東\n")],
    }
    rows = [(c, k, role, text, 0) for c, turns in talks.items() for k, (role, text) in enumerate(turns)] + [(3, 1, "user", "Hi", 0)]
    talks[3] = [first, ("user", "Hi"), ("user", "Hi")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, path int").coalesce(1)
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    trees = conversation_trees(table, path).cache()
    read = {r.conv_id: r for r in read_conversations(trees, path).collect()}
    assert read.keys() == talks.keys()
    for conv, turns in talks.items():
        assert [(t.role, t.text) for t in read[conv].turns] == [(r or "", t or "") for r, t in turns]
        assert read[conv].loss_text == "".join(t or "" for r, t in turns if r == "assistant")
    for tree in trees.collect():
        positions = np.frombuffer(tree.positions, "<i4")
        for node in tree.nodes:
            # A node's first position is the number of tokens it attends to before itself.
            assert positions[node.start] == sum(a.end - a.start for a in node.attends)
    assert conversation_trees(table.limit(0), path).count() == 0


def test_a_long_common_beginning_is_written_once(spark, tokenizers_dir):
    # Made-up chat turns: 30 conversations with the same very long first turn.
    common = "the same long request " * 12_000
    rows = [(c, t, r, x) for c in range(30) for t, r, x in ((1, "user", common), (2, "assistant", f"answer {c}"))]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").coalesce(1)
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    trees = conversation_trees(table, path).cache()
    nodes = trees.select(F.explode("nodes").alias("n")).select("n.*").collect()
    assert sum(n.parent < 0 for n in nodes) == trees.count() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    read = read_conversations(trees, path).collect()
    assert sorted((r.conv_id, r.loss_text) for r in read) == [(c, f"answer {c}") for c in range(30)]
    assert all(r.turns[0].text == common for r in read)
