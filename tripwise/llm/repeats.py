"""Where texts repeat each other: windows of tokens grouped into runs around a shared anchor.

A window is a fixed number of consecutive tokens (words or bytes) of one text.
Each window picks as its anchor the token position whose following gram has
the smallest hash, so equal windows pick the same anchor wherever they stand.
Neighbouring windows mostly share one, and such a run is a single row: only
runs whose anchors start alike can hold equal windows, and runs that are
equal from end to end are settled without looking at their windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.hashing import RangeHash, byte_values, mix, ranges, text_slices, words

#: Tokens of the gram whose hash orders the possible anchors.
ORDER_GRAM = 16
_POSITION = np.uint64(0xFFFFFFFF)

RUNS = "row_key long, doc_id long, anchor long, path long, first_window int, n_windows int"


def word_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and each text's first word index."""
    starts, ends, first = words(data, offsets)
    return RangeHash(byte_values(data))(starts, ends), first


def byte_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A value per byte, and each text's first byte index."""
    return byte_values(data), offsets


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a key that tells apart rows of one id with different texts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.xxhash64("doc_id", text).alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :])


def text_runs(values: np.ndarray, first: np.ndarray, window: int, shared: int) -> tuple[np.ndarray, ...]:
    """The runs of one slice: text index, anchor hash, path hash, first window, windows.

    ``shared`` tokens from the anchor on lie in every window that picks it.
    """
    lengths = np.maximum(np.diff(first) - window + 1, 0)
    if not lengths.sum():
        return (np.zeros(0, np.int64),) * 5
    span_hash = RangeHash(values)
    gram = min(shared, ORDER_GRAM)
    at = np.arange(len(values) - gram + 1)
    order = (span_hash(at, at + gram) & ~_POSITION) | at.astype(np.uint64)
    starts = ranges(first[:-1], lengths)
    anchors = (_smallest(order, window - shared + 1)[starts] & _POSITION).astype(np.int64)
    heads = np.flatnonzero(np.diff(anchors, prepend=-1))
    counts = np.diff(heads, append=len(anchors))
    anchors, begin = anchors[heads], starts[heads]
    text = np.searchsorted(first, begin, side="right") - 1
    return text, span_hash(anchors, anchors + shared), span_hash(begin, begin + counts - 1 + window), begin - first[text], counts


def find_runs(texts: DataFrame, tokens: Callable, window: int, shared: int) -> DataFrame:
    """All runs of all texts of ``keyed_texts``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                text, anchor, path, start, count = text_runs(*tokens(data, offsets), window, shared)
                taken = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row_key").take(taken), rows.column("doc_id").take(taken), pa.array(anchor.view(np.int64)), pa.array(path.view(np.int64)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                    names=["row_key", "doc_id", "anchor", "path", "first_window", "n_windows"],
                )

    return texts.mapInArrow(scan, RUNS)


def spans_by_text(runs: DataFrame, settled: Column) -> DataFrame:
    """Per text, the runs found: ``settled`` ones repeat whole, the windows of the others need a closer look."""
    span = F.struct("first_window", "n_windows", "anchor", settled.alias("settled"))
    return runs.groupBy("row_key").agg(F.collect_set(span).alias("spans"))


def open_windows(texts: DataFrame, spans: DataFrame, tokens: Callable, window: int, token_names: tuple[str, ...]) -> DataFrame:
    """Every text with its settled runs as ``[from, to)`` token spans, and one entry per window still open.

    An entry has the window's first token, its anchor's hash, and one hash
    for each of the equal parts that ``token_names`` names.
    """
    parts = ", ".join(f"{name}: long" for name in token_names)
    entry = f"start: int, anchor: long, {parts}"
    edges = np.linspace(0, window, len(token_names) + 1).astype(np.int64)
    schema = f"row_key long, doc_id long, text string, covered array<struct<first: int, last: int>>, windows array<struct<{entry}>>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                lists = rows.column("spans")
                counts = np.asarray(lists.value_lengths().fill_null(0), dtype=np.int64)
                found = lists.flatten()
                start, count, anchor = (found.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3))
                settled = found.field(3).to_numpy(zero_copy_only=False).astype(bool)
                text = np.repeat(np.arange(len(rows)), counts)

                def per_text(which: np.ndarray, fields: dict[str, np.ndarray]) -> pa.ListArray:
                    sizes = np.bincount(which, minlength=len(rows))
                    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.StructArray.from_arrays([pa.array(x) for x in fields.values()], names=list(fields)))

                covered = per_text(text[settled], {"first": start[settled].astype(np.int32), "last": (start + count - 1 + window)[settled].astype(np.int32)})
                left = ~settled
                where = ranges(start[left], count[left])
                whose = np.repeat(text[left], count[left])
                fields = {"start": where.astype(np.int32), "anchor": np.repeat(anchor[left], count[left])}
                if len(where):
                    values, first = tokens(data, offsets)
                    span_hash, begin = RangeHash(values), first[whose] + where
                    fields |= {name: span_hash(begin + edges[k], begin + edges[k + 1]).view(np.int64) for k, name in enumerate(token_names)}
                else:
                    fields |= {name: np.zeros(0, np.int64) for name in token_names}
                yield pa.RecordBatch.from_arrays([rows.column(c) for c in ("row_key", "doc_id", "text")] + [covered, per_text(whose, fields)], names=["row_key", "doc_id", "text", "covered", "windows"])

    return texts.join(spans, "row_key", "left").mapInArrow(scan, schema)


def covered_tokens(lists: pa.ListArray, first: np.ndarray, length: int) -> np.ndarray:
    """Which of a slice's tokens lie in any of their text's ``[from, to)`` spans."""
    counts = np.asarray(lists.value_lengths().fill_null(0), dtype=np.int64)
    found, base = lists.flatten(), np.repeat(first[:-1], counts)
    change = np.bincount(base + found.field(0).to_numpy(zero_copy_only=False), minlength=length + 1)
    change = change - np.bincount(base + found.field(1).to_numpy(zero_copy_only=False), minlength=length + 1)
    return np.cumsum(change[:length]) > 0


def with_starts(resolved: DataFrame, starts: DataFrame, window: int) -> DataFrame:
    """Add to the covered spans those of single windows, given by ``row_key`` and ``start``."""
    more = starts.groupBy("row_key").agg(F.collect_set(F.struct(F.col("start").alias("first"), (F.col("start") + window).alias("last"))).alias("more"))
    empty = F.array().cast("array<struct<first: int, last: int>>")
    return resolved.drop("windows").join(more, "row_key", "left").select("row_key", "doc_id", "text", F.concat("covered", F.coalesce("more", empty)).alias("covered"))
