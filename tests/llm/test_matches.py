"""Lexical ranking, periodic runs and near-duplicate vectors against brute force on small invented rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tripwise.llm import caps, lexical, periods

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def terms(text):
    return TERMS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def ranked(docs, items, most):
    bags = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(1 for _, bag in bags if bag), sum(sum(bag.values()) for _, bag in bags)
    held = Counter(term for _, bag in bags for term in bag)
    asked = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(terms(text))
    found = []
    for item, wanted in asked.items():
        scores = []
        for i, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n_docs // max(1, n_terms)
            gain = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in wanted if t in bag)
            if gain > 0 and i is not None:
                scores.append((-gain, i))
        found += [(item, rank, i, -gain) for rank, (gain, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(found)


def test_ranking_equals_brute_force(spark, monkeypatch):
    """Made-up texts with many equal bags in another order, letters beyond ASCII, ties, nulls and repeated rows."""
    draw = random.Random(3)
    vocabulary = ["Été", "x1", "ÉTÉ", *("w%d" % k for k in range(40))]
    docs = [(k, " ".join(draw.choice(vocabulary) for _ in range(draw.choice([1, 3, 3, 30])))) for k in range(300)]
    docs += [(1000 - k, "w1, w2!w3") for k in range(40)] + [(2000, None), (2001, ""), (2002, "..."), (None, "w1 w2"), (5, docs[5][1]), (3000, "w1 " * 9000)]
    items = [(k, " ".join(draw.choice(vocabulary) for _ in range(4))) for k in range(30)] + [(7, "w5 W5"), (90, None), (91, "unseen"), (None, "w1"), (92, "w1 w2 w3")]
    monkeypatch.setattr(lexical, "BLOCK_ITEMS", 8)
    monkeypatch.setattr(lexical, "CLASSES_AT_ONCE", 50)
    monkeypatch.setattr(lexical, "_WORDS_AT_ONCE", 5)
    table = spark.createDataFrame([(i, text, 1, "x") for i, text in docs], "doc_id long, text string, score int, terms string").repartition(3)
    asked = spark.createDataFrame([(i, text, 1) for i, text in items], "item_id long, text string, rank int")
    assert sorted(map(tuple, lexical.rank_documents(table, asked).collect())) == ranked(docs, items, 10)
    assert lexical.rank_documents(table.limit(0), asked).count() == 0
    assert lexical.rank_documents(table, asked.limit(0)).count() == 0


def runs_by_trial(own):
    """All runs by trying every period from every place."""
    found, n = set(), len(own)
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and own[end] == own[end - q]:
                end += 1
            if end - start >= max(6, 4 * q) and not any(own[start + d : end] == own[start : end - d] for d in range(1, q)):
                found.add((start, end - start, q))
            start = end - q + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_texts():
    """Made-up texts over few words, where runs of many periods touch, overlap and nest."""
    draw = random.Random(11)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "a b a b a b a b", "A a A a a A a A", "é\té é\né é é", "x " * 3000]
    for _ in range(150):
        text = []
        while len(text) < 60:
            unit = [draw.choice("ab") if draw.random() < 0.8 else draw.choice("cdefgh") for _ in range(draw.randrange(1, 12))]
            text += unit * draw.choice([1, 1, 2, 4, 5, 9])
        texts.append(" ".join(text))
    return texts + [texts[20], texts[20]]


def test_runs_equal_brute_force(spark):
    rows = list(enumerate(periodic_texts()))
    table = spark.createDataFrame([(k, text, "x") for k, text in rows], "doc_id long, text string, runs string").repartition(2)
    found = {r["doc_id"]: r for r in periods.collapse_periods(table).collect()}
    for k, text in rows:
        own = WORDS.findall(text or "")
        runs = runs_by_trial(own)
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert [tuple(run) for run in found[k]["runs"]] == runs, text
        assert (found[k]["n_words"], found[k]["text"]) == (len(own), " ".join(w for i, w in enumerate(own) if i not in gone))
    assert periods.collapse_periods(table.limit(0)).count() == 0


def test_run_repeated_most_often(spark):
    row = periods.run_summaries(spark.createDataFrame([(1, "a b " * 4 + "c " * 9 + "d " * 9), (2, "no run")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (3, 8, 9, 1, 9000) and tuple(row[1])[1:6] == (0, None, None, None, None)


def test_next_above_in_ranges():
    draw = np.random.default_rng(0)
    values = draw.permutation(64)
    tree = periods.WaveletTree(values)
    low = draw.integers(0, 64, 500)
    high, value = draw.integers(low, 65), draw.integers(0, 64, 500)
    expected = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(low, high, value)]
    assert tree.next_above(low, high, value).tolist() == expected


def grouped(rows, similar):
    usable = {k: np.array(v, dtype=float) for k, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    unit = {k: v / np.linalg.norm(v) for k, v in usable.items()}
    links = {k: {j for j in unit if j != k and len(unit[j]) == len(unit[k]) and unit[j] @ unit[k] >= similar} for k, _ in rows if k in unit}
    found = {}
    for k, _ in rows:
        reached, ahead = {k}, [k]
        while ahead:
            fresh = links.get(ahead.pop(), set()) - reached
            reached |= fresh
            ahead += fresh
        found[k] = (len(links.get(k, ())), min(reached), min(reached) == k)
    return found


@pytest.mark.parametrize("part", [2048, 20])
def test_near_vectors_equal_brute_force(spark, monkeypatch, part):
    """Made-up vectors: one large group of copies with little noise, chains, exact copies, odd rows and another width."""
    monkeypatch.setattr(caps, "PART_VECTORS", part)
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(600, 24))
    vectors[100:200] = vectors[0] + 0.08 * draw.normal(size=(100, 24))
    vectors[200:230] = vectors[1]
    for k in range(230, 250):
        vectors[k] = vectors[k - 1] + 0.2 * draw.normal(size=24)
    rows = list(enumerate(vectors.astype(np.float32).tolist()))
    rows += [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [1.0] + [None] * 23), (1004, [2.0, 2.0]), (1005, [1.0, 1.0]), (1006, [3.0]), (1007, [1.0]), (1008, []), (1009, [float("inf")])]
    table = spark.createDataFrame([(k, v, 1) for k, v in rows], "vec_id long, embedding array<float>, copies int").repartition(3)
    found = {r["vec_id"]: tuple(r)[1:] for r in caps.near_vectors(table).collect()}
    expected = grouped(rows, 0.95)
    assert {k: v[1:] for k, v in found.items()} == {k: v[1:] for k, v in expected.items()}
    assert sum(v[0] for v in found.values()) >= 0.99 * sum(v[0] for v in expected.values())
    assert all(found[k][0] <= expected[k][0] for k in expected)
    assert caps.near_vectors(table.limit(0)).count() == 0
