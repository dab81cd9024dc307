"""Remove passages that an earlier document already holds, found in a compacted de Bruijn graph of words.

Every window of consecutive words is an edge of the graph.  Edges that always
follow each other form a path without branches; the runs of ``repeats`` are
such paths already cut to size, so one join on the path's hash settles all
their edges at once.  Only where paths branch - same words at the anchor,
different words around it - are single edges compared.  Both kinds of repeat
come back as word positions in their source documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.hashing import text_slices, words
from tripwise.llm.repeats import covered_tokens, find_runs, keyed_texts, open_windows, spans_by_text, with_starts, word_tokens
from tripwise.session import stored

#: Consecutive words that make a passage.
PASSAGE_WORDS = 13
#: Words from the anchor on that all windows of a run share.
SHARED_WORDS = 5
_NO_ID = (1 << 63) - 1


def _join_kept(data: np.ndarray, offsets: np.ndarray, removed_spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Kept words joined by single spaces, with the offsets of their texts; words and removed words per text."""
    starts, ends, first = words(data, offsets)
    removed = covered_tokens(removed_spans, first, len(starts))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    kept = np.flatnonzero(~removed)
    follows = np.append(text[kept][1:] == text[kept][:-1], False)[: len(kept)]
    change = np.bincount(starts[kept], minlength=len(data) + 2) - np.bincount(ends[kept] + follows, minlength=len(data) + 2)
    shown = np.cumsum(change[: len(data)]) > 0
    spaced = data.copy()
    spaced[ends[kept[follows]]] = 0x20
    return spaced[shown], np.append(0, np.cumsum(shown))[offsets], np.diff(first), np.bincount(text[removed], minlength=len(offsets) - 1)


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_slices(batch):
            kept, bounds, n_words, n_removed = _join_kept(data, offsets, rows.column("covered"))
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(kept)])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), texts.cast(pa.binary()).cast(pa.string()), pa.array(n_words), pa.array(n_removed)], names=["doc_id", "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Cut from each document the words of passages that also start in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``text`` (kept words joined by
    one space), ``n_words`` and ``n_removed``.  Words are runs free of ASCII
    white space.  Passages are judged on the input, not on what is left.
    Null and empty texts have no words; a null id counts as larger than all
    others and stays null; rows that repeat an id never remove each other's
    words; other columns are ignored.
    """
    texts = keyed_texts(docs)
    ordered = texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(_NO_ID)))
    runs = find_runs(ordered, word_tokens, passage_words, min(SHARED_WORDS, passage_words))
    alike = Window.partitionBy("anchor")
    shared = stored(
        runs.withColumns({"low": F.min("doc_id").over(alike), "high": F.max("doc_id").over(alike), "branches": F.min("path").over(alike) != F.max("path").over(alike)})
        .filter("low != high")
        .drop("low", "high"),
        "shared-runs",
    )
    paths = shared.groupBy("anchor", "path").agg(F.min("doc_id").alias("source"))
    placed = shared.join(paths, ["anchor", "path"]).filter("source < doc_id or branches")
    spans = spans_by_text(placed, F.col("source") < F.col("doc_id"))
    resolved = stored(open_windows(ordered, spans, word_tokens, passage_words, ("edge",)), "word-graph")

    edges = resolved.select("row_key", "doc_id", F.inline("windows"))
    sources = edges.groupBy("anchor", "edge").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).filter("source < last").drop("last")
    repeated = edges.join(sources, ["anchor", "edge"]).filter("source < doc_id").select("row_key", "start")
    result = with_starts(resolved, repeated, passage_words).mapInArrow(_render, "doc_id long, text string, n_words long, n_removed long")
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def cut_repeated_passages(spark, sf_dir: str) -> DataFrame:
    """Documents without the 13-word passages that earlier documents hold: counts and a digest of the kept words."""
    cut = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
