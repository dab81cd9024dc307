"""Ranked lexical search for a set of items, scoring each distinct bag of words once.

Documents are first restricted to the words that any item asks for.  Many then
look the same to the search: they hold the same words equally often and are
equally long for their corpus.  Such documents form a class, told by a hash and
confirmed by comparing the bags themselves.  Only one bag of each class is
scored, and its members follow in order of their ids.

Classes are scored against the items in blocks, as a product of two matrices.
All scores are whole numbers below 2**53 within a stripe of words, so floating
point adds them up exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.hashing import RangeHash, byte_values, lower, text_slices, words
from tripwise.session import stored

#: Flags that tell which words the items ask for, a power of two.  A few other
#: words share a flag; they can split a class but never change a score.
FLAGS = 1 << 22
#: Classes scored together, and items in a block on average.
CLASSES_AT_ONCE, BLOCK_ITEMS = 1024, 256
_WORDS_AT_ONCE = 4096
#: Everything but ASCII letters, digits and characters beyond ASCII parts words.
_TERM_BYTES = np.full(256, 0x20, dtype=np.uint8)
for _first, _last in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    _TERM_BYTES[_first:_last] = np.arange(_first, _last)


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a slice, A-Z in lower case, and each text's first word index."""
    data = lower(_TERM_BYTES[data])
    starts, ends, first = words(data, offsets)
    return RangeHash(byte_values(data))(starts, ends), first


def _flag(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(FLAGS - 1)).astype(np.int64)


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and ``term`` for each word that any row of an item holds."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                found, first = terms(data, offsets)
                item = np.repeat(np.arange(len(rows)), np.diff(first))
                yield pa.RecordBatch.from_arrays([rows.column("item_id").take(pa.array(item)), pa.array(found.view(np.int64))], names=["item_id", "term"])

    known = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("item_id IS NOT NULL")
    return known.mapInArrow(scan, "item_id long, term long").distinct()


def asked_flags(asked: DataFrame) -> np.ndarray:
    """One bit per flag, set where an item asks for a word of that flag: half a megabyte, whatever the items."""
    used = asked.select(F.col("term").bitwiseAND(F.lit(FLAGS - 1)).cast("int").alias("flag")).distinct().toArrow()
    flags = np.zeros(FLAGS, dtype=bool)
    flags[used["flag"].to_numpy()] = True
    return np.packbits(flags)


def bags(docs: DataFrame, flags: np.ndarray) -> DataFrame:
    """Each document's number of words, and the asked ones in order of their hashes with how often it holds each."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(flags).astype(bool)
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                found, first = terms(data, offsets)
                doc = np.repeat(np.arange(len(rows)), np.diff(first))
                asked = wanted[_flag(found)]
                found, doc = found[asked].view(np.int64), doc[asked]
                order = np.lexsort((found, doc))
                found, doc = found[order], doc[order]
                heads = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (doc[1:] != doc[:-1]))[: len(found)])
                bounds = pa.array(np.append(0, np.cumsum(np.bincount(doc[heads], minlength=len(rows)))).astype(np.int32))
                counts = np.diff(heads, append=len(found)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(bounds, pa.array(found[heads])), pa.ListArray.from_arrays(bounds, pa.array(counts))],
                    names=["doc_id", "n_terms", "terms", "counts"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(scan, "doc_id long, n_terms long, terms array<long>, counts array<int>")


def classes(found: DataFrame, length: Column, most: int) -> DataFrame:
    """One row per distinct pair of bag and ``m``, with the smallest ids among its members.

    No more than ``most`` members of a class can be among the ``most`` best of
    an item, so every task passes on that many at the most.
    """
    bag = ["key", "m", "terms", "counts"]
    keyed = found.filter("size(terms) > 0 AND doc_id IS NOT NULL").withColumn("m", length).withColumn("key", F.xxhash64("m", "terms", "counts"))
    place = F.row_number().over(Window.partitionBy(*bag).orderBy("doc_id"))
    members = keyed.select("doc_id", *bag, place.alias("place")).filter(F.col("place") <= most)
    return members.groupBy(*bag).agg(F.array_sort(F.collect_list("doc_id")).alias("members")).drop("key")


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), CLASSES_AT_ONCE):
            part = batch.slice(at, CLASSES_AT_ONCE)
            rows = pa.StructArray.from_arrays(part.columns, names=part.schema.names)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), rows)], names=["classes"])


def score(length: np.ndarray, owner: np.ndarray, terms: np.ndarray, counts: np.ndarray, item: np.ndarray, item_terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores of all classes (rows) for all items of a block (columns).

    ``owner`` is the class that holds each of ``terms``, ``item`` the item that
    asks for each of ``item_terms``.
    """
    asked, sample, column = np.unique(item_terms, return_index=True, return_inverse=True)
    weight, n_items = weights[sample], int(item.max()) + 1
    place = np.minimum(np.searchsorted(asked, terms), len(asked) - 1)
    hit = asked[place] == terms
    owner, place, counts = owner[hit], place[hit], counts[hit].astype(np.int64)
    gain = weight[place] * ((1_000_000_000 * counts) // (1000 * counts + 8 * length[owner]))
    total = np.zeros((len(length), n_items), dtype=np.int64)
    for at in range(0, len(asked), _WORDS_AT_ONCE):
        width = min(_WORDS_AT_ONCE, len(asked) - at)
        here, wanted = (place >= at) & (place < at + width), (column >= at) & (column < at + width)
        gains, asks = np.zeros((len(length), width)), np.zeros((width, n_items))
        gains[owner[here], place[here] - at] = gain[here]
        asks[column[wanted] - at, item[wanted]] = 1
        total += (gains @ asks).astype(np.int64)
    return total


def _best(most: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                found, items = batch.column("classes")[row].values, batch.column("items")[row].values
                members = found.field("members")
                found = found.take(pa.array(np.argsort(members.flatten().to_numpy()[members.offsets.to_numpy()[:-1] - members.offsets[0].as_py()], kind="stable")))
                sizes = found.field("terms").value_lengths().to_numpy()
                item = np.repeat(np.arange(len(items)), items.field("terms").value_lengths().to_numpy())
                total = score(
                    found.field("m").to_numpy(), np.repeat(np.arange(len(found)), sizes), found.field("terms").flatten().to_numpy(), found.field("counts").flatten().to_numpy(),
                    item, items.field("terms").flatten().to_numpy(), items.field("weights").flatten().to_numpy(),
                )
                # classes lie in order of their smallest ids, which a stable sort keeps among equal scores
                best = np.argsort(-total, axis=0, kind="stable")[:most]
                which, of = best.T.ravel(), np.repeat(np.arange(len(items)), len(best))
                scores = total[which, of]
                which, of, scores = which[scores > 0], of[scores > 0], scores[scores > 0]
                yield pa.RecordBatch.from_arrays([items.field("item_id").take(pa.array(of)), pa.array(scores), found.field("members").take(pa.array(which))], names=["item_id", "score", "members"])

    return scan


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` documents that score highest for each item.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; only scores
    above 0 count, and of equal ones the smaller id comes first.  A word's
    weight falls with the number of documents that hold it; what a document
    gains from a word rises with its occurrences and falls with the document's
    length.  Rows that share an item's id are one item with the words of all of
    them.  Null and empty texts have no words.  Every row of ``docs`` counts as
    a document; those without an id count for the weights but are never
    returned, and items without one are left out.  Other columns are ignored.
    """
    asked = stored(item_terms(items), "item-terms")
    found = stored(bags(docs, asked_flags(asked)), "bags")
    n_docs, n_terms = found.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("held"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("held") + 1))).alias("weight")
    weighted = stored(asked.join(holders, "term").select("item_id", "term", weight), "term-weights")

    n_blocks = -(-max(1, weighted.select("item_id").distinct().count()) // BLOCK_ITEMS)
    by_item = weighted.groupBy("item_id").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights"))
    item = F.struct("item_id", "terms", "weights")
    blocks = by_item.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)).alias("block")).agg(F.collect_list(item).alias("items"))

    length = F.expr(f"10 + (90 * n_terms * {n_docs}L) div {max(1, n_terms)}L")
    bundles = classes(found, length, most).mapInArrow(_bundle, "classes array<struct<m: long, terms: array<long>, counts: array<int>, members: array<long>>>")
    visits = bundles.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
    scored = visits.join(blocks, "block").mapInArrow(_best(most), "item_id long, score long, members array<long>")

    first = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("members")[0]))
    leading = scored.withColumn("place", first).filter(F.col("place") <= most).select("item_id", "score", F.explode("members").alias("doc_id"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return leading.withColumn("rank", rank).filter(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark, sf_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
