"""The corpus stages in a row, over made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    """Forty made-up texts, the first one copied and nearly copied; the few with an invented insult can't teach much."""
    draw = random.Random(4)
    texts = [" ".join(f"w{draw.randrange(500)}" for _ in range(60)) for _ in range(40)]
    texts += [texts[0], texts[0] + " more"]
    rows = [(i, text, "en", "s1", len(text)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, 0, int(i in (5, 6, 7))) for i in range(20)], "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    clean = corpus_pipeline.without_toxic(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} >= set(range(42)) - {5, 6, 7}
    single = corpus_pipeline.without_copies(spark, docs, str(tmp_path))
    assert {r.doc_id for r in single.collect()} == set(range(42)) - {40}
    assert {r.doc_id for r in corpus_pipeline.without_near_copies(spark, single, str(tmp_path)).collect()} == set(range(40))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} >= set(range(1, 40)) - {5, 6, 7}
