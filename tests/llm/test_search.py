"""URL verdicts and nearest vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwise.llm import neighbours, urls


def test_rules_and_learned_verdicts(spark):
    """The URLs are made up for the test."""
    known = [(k, f"http://a{k}.example.net/{lang}/{k}") for k, lang in enumerate(["es", "fr"] * 40)] + [(100 + k, f"https://b{k}.site.com/de/{k}?q=1") for k in range(80)]
    asked = [(900, "HTTPS://WWW.Example.COM/en/x#y"), (901, "http://example.com/en/"), (902, "http://m.example.com/en/1"), (903, "http://notexample.com/en/1"), (904, None), (905, "no scheme"), (906, "http://x.com"), (907, "http://q.org/es/3"), (908, "ftp://u?x=://v/w")]
    pages = spark.createDataFrame([(i, url, "other") for i, url in known + asked], "page_id long, url string, host string")
    found = {r["page_id"]: tuple(r)[1:] for r in urls.judge_urls(pages).collect()}
    assert found[900] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert found[901] == ("example.com", "/en/", "example.com/en/", "block")
    assert found[902][2:] == ("example.com/en/", "block") and found[903][2:] == ("com/", "allow")
    assert found[904][:3] == found[905][:3] == ("", "", None)
    assert found[906][:3] == ("x.com", "", None) and found[908][:3] == ("u", "", None)
    assert found[907][2:] == (None, "block")
    assert all(verdict in ("allow", "block") for *_, verdict in found.values())
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_learned_verdicts_on_held_out_urls(spark):
    labelled = spark.range(600).selectExpr("concat('h', id, if(id % 2 = 0, '.shop', '.info')) as host", "concat('/p/', id) as path", "if(id % 2 = 0, 'block', 'allow') as verdict")
    pages = spark.range(1000, 1200).selectExpr("id as page_id", "concat('http://h', id, if(id % 2 = 0, '.shop', '.info'), '/p/', id) as url")
    found = urls.judge_urls(pages, labelled=labelled).collect()
    assert np.mean([(r["verdict"] == "block") == (r["page_id"] % 2 == 0) for r in found]) > 0.95


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(300, 8)).astype(np.float32)
    vectors[40:60] = vectors[0]
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)] + [(1000, None, 1), (1020, [0.0] * 8, 1), (1040, [float("nan")] * 8, 1), (1060, [None] * 8, 1), (1080, [1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int").repartition(3)
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    exact = vectors.astype(np.float64)
    for query in range(0, 300, 20):
        scores = (exact * exact[query]).sum(axis=1)
        best = [k for k in np.lexsort((np.arange(300), -scores)) if k != query][:20]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["vec_id"] for r in own] == best and [r["rank"] for r in own] == list(range(1, 21))
        assert [r["score"] for r in own] == pytest.approx(scores[best].tolist(), rel=1e-12)
    assert {r["query_id"] for r in found} == set(range(0, 300, 20))
    assert neighbours.nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_long_vectors_are_found_at_wider_angles(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(64, 32))[draw.integers(0, 64, 16_000)] + 0.7 * draw.normal(size=(16_000, 32))
    vectors *= (np.exp(draw.normal(size=16_000)) / np.linalg.norm(vectors, axis=1))[:, None]
    table = spark.createDataFrame([(k, v) for k, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>").coalesce(1)
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest_vectors(table, F.col("vec_id") % 200 == 0).collect()}
    scores = vectors[::200] @ vectors.T
    scores[np.arange(80), np.arange(0, 16_000, 200)] = -np.inf
    best = {(200 * q, int(k)) for q, row in enumerate(scores) for k in np.argsort(-row)[:20]}
    assert len(found & best) / len(best) > 0.95


def test_footrule_sums():
    draw = np.random.default_rng(2)
    ranks = np.argsort(draw.random((4096, 256)), axis=1).astype(np.uint8).T.copy()
    assert (neighbours.footrule(ranks, ranks[:, :1]) == np.abs(ranks.astype(int) - ranks[:, :1].astype(int)).sum(axis=0)).all()
