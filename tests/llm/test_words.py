"""Source audit, source mix and spelling variants against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bomflow.llm import divergence, jobs, mixing, spelling
from bomflow.llm.words import coded_words

LOWER = {i: i + 32 for i in range(65, 91)}
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))


def audit(rows, least_docs=30, top=50):
    """The audit of (context, group, text) rows, term by term."""
    count, held, terms = defaultdict(Counter), defaultdict(Counter), defaultdict(list)
    groups = sorted({(c or "", g or "") for c, g, _ in rows}, key=lambda x: [y.encode() for y in x])
    for context, group, text in rows:
        found = [t.translate(LOWER) for t in TERM.findall(text or "")]
        count[context or "", group or ""].update(found)
        held[context or ""].update(set(found))
    for context in {c for c, _ in groups}:
        terms[context] = [t for t, n in held[context].items() if n >= least_docs]

    def shares(context, counter):
        total, v = sum(counter[t] for t in terms[context]), len(terms[context])
        return {t: 1 + 10**9 * (counter[t] + 5) // (total + 5 * v) for t in terms[context]}

    out = []
    whole = {c: shares(c, sum((count[g] for g in groups if g[0] == c), Counter())) for c in terms}
    for context, group in groups:
        p = shares(context, count[context, group])
        pairs = []
        for other in [g for c, g in groups if c == context and g != group]:
            q = shares(context, count[context, other])
            pairs.append((-sum(abs(p[t] - q[t]) for t in p), other.encode(), other))
        q = whole[context]
        ahead = [(q[t] - p[t], t.encode(), t) for t in p if count[context, group][t] and p[t] > q[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(ahead)[:top])):
            out.extend((context, group, part, item, -value, i + 1) for i, (value, _, item) in enumerate(items))
    return sorted(out)


def test_audit_equals_a_count_term_by_term(spark, data_dir):
    docs = table(spark, data_dir)
    rows = [tuple(r) for r in docs.select("lang", "source", "text").collect()]
    got = sorted(tuple(r) for r in jobs.source_audit(spark, os.path.join(data_dir, "sf0.001")).collect())
    assert got == audit(rows)


def test_audit_of_odd_rows(spark, documents, no_documents):
    # Made-up rows: null context, group and text, a group without terms, equal texts, and a clashing column.
    rows = [("en", "a", "One two TWO"), ("en", "b", "two three"), ("en", None, None), (None, "a", "é÷É x"), (None, "b", "x"), ("xx", "only", "..")]
    odd = spark.createDataFrame([(*r, "x") for r in rows * 2], "lang string, source string, text string, term string")
    got = sorted(tuple(r) for r in divergence.source_divergence(odd, least_docs=2).collect())
    assert got == audit(rows * 2, least_docs=2)
    assert divergence.source_divergence(no_documents, group="id").count() == 0
    assert divergence.source_divergence(documents, group="id").count() == 0


def test_bitmap_cells_equal_single_terms():
    rng = np.random.default_rng(3)
    counts, share = rng.integers(0, 4, (5, 64)), rng.integers(1, 99, (5, 4))
    source, level = np.array([(s, c) for s in range(5) for c in (1, 2, 3) if (counts[s] == c).any()]).T
    bits = np.array([sum(1 << int(t) for t in np.flatnonzero(counts[s] == c)) for s, c in zip(source, level)], np.uint64)
    each = np.take_along_axis(share, counts, 1)
    held = (counts > 0).any(0)
    want = np.abs(each[:, None, held] - each[None, :, held]).sum(2)
    assert np.array_equal(divergence.block_sums(share[:, 0], source, share[source, level], bits), want)


def test_words_of_odd_texts():
    texts = pa.array(["Ab é×c—d", None, "", "ÀB1c"])
    for latin, want in ((False, [("ab", 0), ("é×c—d", 0), ("Àb", 3), ("c", 3)]), (True, [("ab", 0), ("é×c", 0), ("d", 0), ("Àb", 3), ("c", 3)])):
        found = [(names[int(c)].as_py(), int(r)) for names, code, row in coded_words(texts, latin) for c, r in zip(code, row)]
        assert found == want


def shared_targets(sizes, weights, share, most):
    target, open_ones = dict.fromkeys(sizes, 0.0), set(sizes)
    left = share * sum(sizes.values())
    while open_ones:
        level = left / sum(weights[s] for s in open_ones)
        full = {s for s in open_ones if level * weights[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weights[s] for s in open_ones}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ones -= full
    return target


def test_mix_takes_each_source_to_its_target(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = jobs.mixed_documents(spark, folder).collect()
    docs = {r.doc_id: r for r in table(spark, data_dir).collect()}
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    sizes, taken, partial = Counter(), Counter(), Counter()
    for r in rows:
        source = docs[r.doc_id].source
        assert r["size"] == len(WORD.findall(docs[r.doc_id].text or ""))
        assert 0 <= r.taken <= 2 * r["size"]
        sizes[source] += r["size"]
        taken[source] += r.taken
        partial[source] += r["size"] > 0 and r.taken % r["size"] > 0
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    want = shared_targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5, 2)
    for r in rows:
        source = docs[r.doc_id].source
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
    assert all(taken[s] == round(want[s]) and partial[s] <= 1 for s in sizes)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, jobs.mixed_documents(spark, folder).collect()))


def test_mix_of_odd_rows_and_its_texts(spark, no_documents):
    # Made-up rows: null and empty texts, a null id and source, repeated rows, and columns that the mix adds itself.
    rows = [(1, "a", " one two\tthree four ", 9), (2, "a", None, 9), (2, "a", "five six seven", 9), (2, "a", "five six seven", 9), (None, None, "x y", 9), (3, None, "", 9), (4, "c", "", 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, size int")
    weights = spark.createDataFrame([("a", 1), (None, 5), ("c", 1)], "source string, weight int")
    mixed = mixing.mix_sources(docs, weights, share=0.9).cache()
    assert mixed.columns == ["doc_id", "source", "text", "size", "source_size", "target", "taken"]
    assert mixed.count() == len(rows)
    totals = {r.source: (r.target, r.taken) for r in mixed.groupBy("source").agg(F.max("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    assert totals[None] == (4.0, 4) and totals["c"] == (0.0, 0)
    assert totals["a"][0] == pytest.approx(0.9 * 12 - 4) and abs(totals["a"][1] - round(totals["a"][0])) <= 1
    texts = mixing.mixed_texts(mixed)
    assert texts.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(t for _, t in totals.values())
    assert {r.text for r in texts.filter("source is null").collect()} == {"x y"}
    for share, want in ((5.0, 24), (0.0, 0)):
        assert mixing.mix_sources(docs, weights, share=share).select(F.sum("taken")).first()[0] == want or share == 5.0
    assert mixing.mix_sources(docs, weights, share=5.0).filter("taken != 2 * size").count() == 0
    assert mixing.mix_sources(no_documents.withColumnRenamed("lang", "source"), weights).count() == 0


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}


def variants(texts, least_letters=5, least_count=3):
    found = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in found.items() if len(w) >= least_letters and n >= least_count}
    letters, form, near = {c for w in words for c in w}, {}, {}
    for w, n in words.items():
        near[w] = sorted((-words[v], v) for v in edits(w, letters) - {w} if v in words)
        form[w] = near[w][0][1] if near[w] and -near[w][0][0] >= 2 * n else None
    out = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), words[form[w]] if form[w] else None))
    return sorted(out, key=lambda r: r[0])


def test_variants_equal_brute_force(spark, data_dir):
    docs = table(spark, data_dir)
    got = sorted((tuple(r) for r in spelling.spelling_variants(docs, least_count=1).collect()), key=lambda r: r[0])
    assert got == variants([r.text for r in docs.select("text").collect()], least_count=1)


def test_variants_of_odd_words(spark, no_documents):
    # Made-up words: chains of forms, ties, accents, a very long word, and null and empty texts.
    chain = {"colour": 40, "color": 9, "colr": 4, "colur": 4, "été": 30, "étés": 3, "ete": 8, "x" * 3000: 6, "x" * 2999: 3, "ab": 5, "ba": 5}
    texts = [None, "", " 12 ", *[" ".join([w.upper() if i % 2 and w.isascii() else w for i in range(n)]) for w, n in chain.items()]]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    got = sorted((tuple(r) for r in spelling.spelling_variants(docs, least_letters=1).collect()), key=lambda r: r[0])
    assert got == variants(texts, least_letters=1)
    assert {r[0]: r[2] for r in got}["colr"] == "colour"
    assert spelling.spelling_variants(no_documents).count() == 0



def test_the_vocabulary_is_not_sent_to_every_task(spark):
    words = spark.createDataFrame([("bolt", 9), ("bolts", 3), ("volt", 2)], "word string, n long")
    docs = spark.createDataFrame([("bolts " * 9 + "boltz " * 3,)], "text string")
    for out in (spelling.near_words(words), spelling.spelling_variants(docs)):
        assert out.count() > 0
        assert "Broadcast" not in out._jdf.queryExecution().executedPlan().toString()


def test_neighbour_hashes_are_those_of_the_edited_words():
    words = ["abcde", "é", "zzzz"]
    letters = "abcdefghijklmnopqrstuvwxyzéà"
    for rows, codes in spelling.neighbour_codes(words):
        for row, have in zip(rows, codes, strict=True):
            want = spelling.reduced_codes(sorted(edits(words[row], letters) | {words[row]}) if len(words[row]) > 1 else [words[row]])
            assert set(want.tolist()) <= set(have.tolist())
