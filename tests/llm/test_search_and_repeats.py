"""Lexical search, repeated passages and hard negatives against brute force, on small made-up rows."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vendora.llm import hard_negatives, lexical, repeats, top_k

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_search_ranks_like_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical, "FIRST_STEP", 2)
    monkeypatch.setattr(lexical, "CHUNK_POSTINGS", 300)
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdé0", k=draw.randint(1, 3))) for _ in range(60)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 40))) for _ in range(200)]
    texts += [None, "", "--", texts[0], texts[0].upper(), "AB-ab_ab\x00É"]
    items = [None, "", "zzz", "ab", " ".join(words[:9]), " ".join(words), texts[0]]
    documents = spark.createDataFrame(list(enumerate(texts)) + [(None, "ab")], "doc_id long, text string").withColumn("rank", F.lit("x"))
    found = lexical.search_texts(documents, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), k=7)
    counts = [collections.Counter(_terms(t)) for t in texts]
    lengths = [sum(c.values()) for c in counts]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    wanted = []
    for item, text in enumerate(items):
        scores = collections.Counter()
        for term in set(_terms(text)):
            holding = [i for i, c in enumerate(counts) if term in c]
            for i in holding:
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * len(holding) + 1)))
                scores[i] += weight * ((10**9 * counts[i][term]) // (1000 * counts[i][term] + 8 * (10 + 90 * lengths[i] * n // total)))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:7]
        wanted += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == wanted


@pytest.mark.parametrize("group", [8192, 2])
def test_repeats_are_cut_like_by_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP_RANGES", group)
    monkeypatch.setattr(repeats, "PIECE_BYTES", 700)
    length, draw = 60, random.Random(7)
    prose = lambda n: "".join(draw.choices("abcdefgh é", k=n))
    shared = [prose(90) for _ in range(3)]
    texts = [prose(draw.randint(0, 80)) + draw.choice(shared)[draw.randint(0, 9) :] + prose(draw.randint(0, 80)) for _ in range(40)]
    texts += [None, "", "short", "x" * 500, "ab" * 59, prose(59) * 2, texts[0], texts[0][:70] + "!" + texts[0][70:], prose(3000) + shared[0]]
    rows = [(None if i == 3 else i % 45, t) for i, t in enumerate(texts)]  # some ids occur twice
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("x")), length)
    raw = [(t or "").encode() for t in texts]
    seen = collections.Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    wanted = []
    for (doc_id, _), text in zip(rows, raw, strict=True):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((np.diff(gone.astype(int), prepend=0) > 0).sum())
        wanted.append((doc_id, np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), spans))
    assert sorted(((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in found.collect()), key=str) == sorted(wanted, key=str)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 70)
    monkeypatch.setattr(hard_negatives, "SCORED_ROWS", 8)
    draw = np.random.default_rng(5)
    numbers, labels = draw.integers(-3, 6, (300, 6)) / 4, draw.integers(0, 3, 300)
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(numbers, labels, strict=True))]
    odd = [(900, None, 1), (910, [0.5, None, 0.0, 0.0, 0.0, 0.0], 1), (920, [1.0] * 6, None), (930, [1.0] * 3, 1), rows[0]]
    table = spark.createDataFrame(rows[1:] + odd, "vec_id long, embedding array<double>, label int")
    vectors = top_k.integer_vectors(table, 256, keep=["label"])
    found = {tuple(r) for r in hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0, 4, 3).collect()}
    whole = np.floor(numbers * 256).astype(int)
    wanted = set()
    for a in range(0, 300, 10):
        scores = whole @ whole[a]
        order = [i for i in sorted(range(300), key=lambda i: (-scores[i], i)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:4]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:3]
            wanted |= {(a, p, rank, i, int(scores[p]), int(scores[i])) for rank, i in enumerate(near, 1)}
    assert found == wanted and len(wanted) > 100


def test_empty_tables_give_empty_results(spark):
    texts = spark.createDataFrame([], "doc_id long, text string")
    assert lexical.search_texts(texts, texts.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert repeats.remove_repeats(texts).count() == 0
    vectors = top_k.integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), keep=["label"])
    assert hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).count() == 0
