"""Remove long byte strings that occur more than once anywhere in the corpus, with a distributed suffix sort.

Suffixes are sorted by their leading tokens, where a token is the hash of a
block of bytes: as many tokens as make up the string length.  Spark samples
splitters, deals the suffixes out by range, and sorts each bucket; equal
strings then stand beside each other, and buckets compare their first and
last suffixes.  The splitters include the position, so one very common string
spreads over as many buckets as it needs.

Only suffixes that can matter are sorted: those in runs (see ``repeats``)
whose anchor string occurs elsewhere with different surroundings.  Runs that
recur whole are settled before, one row per run instead of one per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.hashing import text_slices
from tripwise.llm.repeats import byte_tokens, covered_tokens, find_runs, keyed_texts, open_windows, spans_by_text, with_starts
from tripwise.session import stored

#: Bytes of a string that must recur to be removed.
STRING_BYTES = 400
#: Part of the string length that all strings of a run share from the anchor on.
SHARED_PART = 0.75
_SUFFIX = ["lead", "next", "row_key", "start"]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one sorted bucket, the suffixes equal to a neighbour, and the first and last ones."""
    waiting, equal_before, opening = None, False, True
    names = [*_SUFFIX, "repeated", "outer"]

    def tell(rows: np.ndarray, repeated: np.ndarray, outer: np.ndarray) -> pa.RecordBatch:
        shown = repeated | outer
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(x[shown], kind) for x, kind in zip(rows, types)] + [pa.array(repeated[shown]), pa.array(outer[shown])], names=names)

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in _SUFFIX])
        rows = rows if waiting is None else np.concatenate([waiting, rows], axis=1)
        same = (rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] == rows[1, :-1])
        before = np.append(equal_before, same)
        outer = np.zeros(len(before), dtype=bool)
        outer[0] = opening
        if len(before) > 1:
            yield tell(rows[:, :-1], before[:-1] | same, outer[:-1])
            opening = False
        waiting, equal_before = rows[:, -1:], before[-1]
    if waiting is not None:
        yield tell(waiting, np.array([equal_before]), np.array([True]))


def repeated_suffixes(suffixes: DataFrame) -> DataFrame:
    """``row_key`` and ``start`` of every suffix whose leading tokens ``lead`` and ``next`` occur twice or more."""
    buckets = suffixes.select(_SUFFIX).repartitionByRange(*_SUFFIX).sortWithinPartitions(*_SUFFIX)
    compared = stored(buckets.mapInArrow(_neighbours, "lead long, next long, row_key long, start int, repeated boolean, outer boolean"), "suffix-neighbours")
    outer = compared.filter("outer")
    across = outer.groupBy("lead", "next").agg(F.count("*").alias("met")).filter("met > 1")
    met = outer.filter("not repeated").join(across, ["lead", "next"])
    return compared.filter("repeated").select("row_key", "start").union(met.select("row_key", "start"))


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_slices(batch):
            removed = covered_tokens(rows.column("covered"), offsets, len(data))
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            inner = offsets[offsets < len(data)]
            begins[inner] = removed[inner]
            count = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
            bounds = np.append(0, np.cumsum(~removed))[offsets].astype(np.int64)
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(bounds), pa.py_buffer(data[~removed])])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), kept.cast(pa.binary()), pa.array(np.diff(offsets)), pa.array(count(removed)), pa.array(count(begins))], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_strings(docs: DataFrame, string_bytes: int = STRING_BYTES) -> DataFrame:
    """Cut every byte covered by a string of ``string_bytes`` that also starts anywhere else.

    Returns one row per input row: ``doc_id``, ``kept`` (the remaining bytes,
    binary since a cut may fall inside a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (cuts).  Both copies go; overlapping
    occurrences count, also within one text; strings never run on into
    another text and are judged on the input.  Null texts count as empty,
    null ids are kept, repeated rows are copies of each other, and other
    columns are ignored.
    """
    texts = keyed_texts(docs)
    runs = find_runs(texts, byte_tokens, string_bytes, max(1, int(string_bytes * SHARED_PART)))
    alike = Window.partitionBy("anchor")
    shared = stored(
        runs.drop("doc_id")
        .withColumns({"places": F.count("*").over(alike), "branches": F.min("path").over(alike) != F.max("path").over(alike)})
        .filter("places > 1")
        .drop("places"),
        "shared-strings",
    )
    paths = shared.groupBy("anchor", "path").agg(F.count("*").alias("copies"), F.min(F.struct("row_key", "first_window")).alias("model"))
    placed = shared.join(paths, ["anchor", "path"])
    is_model = F.struct("row_key", "first_window") == F.col("model")
    roles = F.array_compact(F.array(F.when(F.col("copies") > 1, True), F.when(F.col("branches") & is_model, False)))
    spans = spans_by_text(placed.withColumn("whole", F.explode(roles)), F.col("whole"))
    resolved = stored(open_windows(texts, spans, byte_tokens, string_bytes, ("lead", "next")), "open-suffixes")
    repeated = repeated_suffixes(resolved.select("row_key", F.inline("windows")))
    return with_starts(resolved, repeated, string_bytes).mapInArrow(_render, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def cut_repeated_strings(spark, sf_dir: str) -> DataFrame:
    """Documents without the 400-byte strings that occur twice: counts and a digest of the remaining bytes."""
    cut = remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
