"""Pack tokenised documents into training sequences of fixed length: concatenate and cut.

Tokens are written once, each row knowing its partition and its offset in it.
Summing the partitions' totals gives every document's place in one endless
row of tokens, and cutting that row at multiples of the sequence length gives
the pieces.  No token is shuffled: the second pass only needs one number per
partition.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.hashing import ranges, text_slices
from tripwise.llm.tokens import encoder
from tripwise.session import stored

SEQUENCE_TOKENS = 1024
#: Token that closes each document.
END_TOKEN = 0
TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenize_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Stored token ids per document: ``doc_id``, ``part``, ``part_offset``, ``doc_tokens`` and ``ids``.

    ``ids`` holds little-endian 16-bit numbers if the vocabulary allows, else 32-bit ones.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, offset = encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        width = tokenizer.id_type.itemsize
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                ids, bounds = tokenizer.encode(rows.column("text"), data, offsets)
                closed = np.insert(ids, bounds[1:], END_TOKEN).astype(tokenizer.id_type)
                bounds = bounds + np.arange(len(bounds))
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(bounds * width), pa.py_buffer(closed)])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(rows), part, np.int32)), pa.array(offset + bounds[:-1]), pa.array(np.diff(bounds)), packed.cast(pa.binary())],
                    names=["doc_id", "part", "part_offset", "doc_tokens", "ids"],
                )
                offset += int(bounds[-1])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(texts.mapInArrow(encode, "doc_id long, part int, part_offset long, doc_tokens long, ids binary"), "tokens")


def _cutter(length: int, with_tokens: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "ids"):
                first, tokens = (rows.column(c).to_numpy() for c in ("first_token", "doc_tokens"))
                pieces = (first + tokens - 1) // length - first // length + 1
                row = np.repeat(np.arange(len(first)), pieces)
                sequence = ranges(first // length, pieces)
                begin = np.maximum(first[row], sequence * length)
                size = np.minimum((first + tokens)[row], (sequence + 1) * length) - begin
                # the slice's ids lie end to end, and so do its pieces
                ids = data.view("<u2" if len(data) == 2 * tokens.sum() else "<u4").astype("<u4")
                bounds = np.append(0, np.cumsum(size * 4)).astype(np.int32)
                columns = {"doc_id": rows.column("doc_id").take(pa.array(row)), "start": begin - first[row], "length": size, "doc_tokens": tokens[row], "sequence_id": sequence, "offset": begin - sequence * length}
                if with_tokens:
                    columns["tokens"] = pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
                else:
                    content = memoryview(ids).cast("B")
                    columns["ids_crc32"] = pa.array([zlib.crc32(content[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.int64())
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()], names=list(columns))

    return cut


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS, with_tokens: bool = True) -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` tokens; only the last sequence may be shorter.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``doc_tokens`` (with the closing token),
    ``sequence_id``, ``offset`` in the sequence, and ``tokens``, the ids as
    little-endian unsigned 32-bit numbers, or ``ids_crc32``, their checksum.
    Null and empty texts consist of the closing token; null ids and repeated
    rows are packed like others; other columns are ignored.
    """
    tokens = tokenize_documents(docs, tokenizer_path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total")).select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(parts), "part").select("doc_id", (F.col("base") + F.col("part_offset")).alias("first_token"), "doc_tokens", "ids")
    last = "tokens binary" if with_tokens else "ids_crc32 long"
    return placed.mapInArrow(_cutter(length, with_tokens), f"doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, {last}")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens: where each piece lies, and a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer(), with_tokens=False)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
