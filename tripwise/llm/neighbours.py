"""Approximate nearest neighbours by largest inner product, with a permutation index.

Every vector is represented by the order in which it sees a fixed set of
pivots.  Blocks of vectors store that as inverted files: one list per pivot
with the pivot's rank for each vector.  A query walks the lists and adds up
how far its own ranks lie from theirs (the footrule distance); the closest
share of each block is then ranked by exact inner products.

Vectors get one more component that makes all of them equally long, and
queries get 0 there: the largest inner product is then the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.session import stored

#: Pivots, taken from the vectors with the smallest hashes; ranks fit a byte.
PIVOTS = 256
#: Part of each block whose inner products are computed, and the least number.
RERANKED_SHARE, LEAST_RERANKED = 0.05, 500
BLOCK_ROWS = 16_384
#: Groups that candidate blocks are dealt to; every block of queries visits each.
GROUPS = 32
_BLOCK = "ids binary, vectors binary, ranks binary"


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Up to ``PIVOTS`` distinct vectors, of the most frequent length, from a bounded sample."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(8 * PIVOTS).select("embedding").toPandas()["embedding"]
    lengths = sample.map(len)
    if not len(sample):
        return np.zeros((0, 0))
    distinct = dict.fromkeys(tuple(x) for x in sample[lengths == lengths.mode()[0]])
    return np.array(list(distinct)[:PIVOTS], dtype=np.float64)


def _filled_up(rows: np.ndarray, longest: float) -> np.ndarray:
    """The component that brings each row to the length of the longest."""
    return np.sqrt(np.maximum(longest**2 - (rows**2).sum(axis=1), 0))


def _blocks(vectors: DataFrame, pivots: np.ndarray, longest: float, queries: bool = False) -> DataFrame:
    """Vectors in blocks, with one list of ranks per pivot."""
    unit, last = pivots.T / longest, _filled_up(pivots, longest) / longest

    def block(ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(ids, kind="stable")
        ids, rows = ids[order], rows[order]
        seen = rows @ unit
        if not queries:
            seen += np.outer(_filled_up(rows, longest), last)
        nearest_first = np.argsort(-seen, axis=1, kind="stable")
        ranks = np.empty(nearest_first.shape, dtype=np.uint8)
        np.put_along_axis(ranks, nearest_first, np.arange(len(pivots), dtype=np.uint8)[None, :], axis=1)
        return pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "vectors": [rows.tobytes()], "ranks": [np.ascontiguousarray(ranks.T).tobytes()]})

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = np.zeros(0, np.int64), np.zeros((0, pivots.shape[1]))
        for batch in batches:
            flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            ids, rows = np.append(ids, batch.column("vec_id").to_numpy()), np.concatenate([rows, flat.reshape(batch.num_rows, -1)])
            while len(ids) >= BLOCK_ROWS:
                yield block(ids[:BLOCK_ROWS], rows[:BLOCK_ROWS])
                ids, rows = ids[BLOCK_ROWS:], rows[BLOCK_ROWS:]
        if len(ids):
            yield block(ids, rows)

    return vectors.filter(F.size("embedding") == pivots.shape[1]).select("vec_id", "embedding").mapInArrow(build, _BLOCK)


_LOW_BYTES = np.uint64(0x00FF00FF00FF00FF)
#: Vectors whose ranks are compared at a time, so that they stay in the processor's cache.
_STRIDE = 2048


def footrule(lists: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Sum of rank differences between one query and each vector (a column of ``lists``).

    Eight differences are added at a time as two sets of 16-bit sums, which
    256 pivots cannot overflow.  The number of columns must divide by eight.
    """
    sums = np.empty((lists.shape[1] // 8, 4, 2), dtype="<u2")
    for at in range(0, lists.shape[1], _STRIDE):
        part = lists[:, at : at + _STRIDE]
        apart = (np.maximum(part, own) - np.minimum(part, own)).view("<u8")
        here = slice(at // 8, at // 8 + apart.shape[1])
        sums[here, :, 0] = (apart & _LOW_BYTES).sum(axis=0).view("<u2").reshape(-1, 4)
        sums[here, :, 1] = ((apart >> np.uint64(8)) & _LOW_BYTES).sum(axis=0).view("<u2").reshape(-1, 4)
    return sums.reshape(-1)


def _searcher(width: int, n_pivots: int, count: int):
    def closest(distance: np.ndarray, wanted: int) -> np.ndarray:
        """The smallest distances; of those that tie at the end, the smallest ids."""
        if wanted >= len(distance):
            return np.arange(len(distance))
        limit = np.partition(distance, wanted - 1)[wanted - 1]
        below = np.flatnonzero(distance < limit)
        return np.append(below, np.flatnonzero(distance == limit)[: wanted - len(below)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                read = lambda name, kind: np.frombuffer(batch.column(name)[row].as_buffer(), dtype=kind)
                ids, vectors, lists = read("ids", np.int64), read("vectors", np.float64).reshape(-1, width), read("ranks", np.uint8).reshape(n_pivots, -1)
                queries, asked, query_ranks = read("query_ids", np.int64), read("query_vectors", np.float64).reshape(-1, width), read("query_ranks", np.uint8).reshape(n_pivots, -1)
                lists = np.pad(lists, ((0, 0), (0, -len(ids) % 8)))
                wanted, found = max(LEAST_RERANKED, int(RERANKED_SHARE * len(ids))), []
                for k, query in enumerate(queries):
                    distance = footrule(lists, query_ranks[:, k : k + 1])[: len(ids)]
                    near = closest(distance, wanted + 1)
                    near = near[ids[near] != query]
                    scores = (vectors[near] * asked[k]).sum(axis=1)
                    best = np.lexsort((ids[near], -scores))[:count]
                    found.append((np.full(len(best), query), ids[near[best]], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["query_id", "vec_id", "score"])

    return search


def nearest_vectors(embeddings: DataFrame, queries: Column, count: int = 20) -> DataFrame:
    """The ``count`` nearest rows found for each row that the condition ``queries`` picks.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id.  Rows with the
    query's own id are never its neighbours.  Null ids, unusable vectors (see
    ``usable``) and those of another length than most take no part; other
    columns are ignored.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("is_query")).filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    pivots = choose_pivots(vectors)
    if not len(pivots):
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same_width = vectors.filter(F.size("embedding") == pivots.shape[1])
    longest = same_width.agg(F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)))).first()[0]
    index = stored(_blocks(vectors, pivots, longest).withColumn("group", F.pmod(F.monotonically_increasing_id() + F.shiftright(F.monotonically_increasing_id(), 33), F.lit(GROUPS))), "permutation-index")
    asked = _blocks(vectors.filter("is_query"), pivots, longest, queries=True).toDF("query_ids", "query_vectors", "query_ranks")
    visits = asked.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(GROUPS - 1).cast("long"))))
    found = visits.join(index, "group").drop("group").mapInArrow(_searcher(pivots.shape[1], len(pivots), count), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, sf_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 nearest of all others."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
