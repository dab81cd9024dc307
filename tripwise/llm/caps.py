"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; it takes the vectors that lie within a cap around it.
Vectors at a small angle fall into mostly the same caps, others hardly ever
meet.  The directions are random product codes: each combines one word from
every of a few short codes, one code per block of coordinates.  So a vector's
caps are listed without trying all directions: words that cannot reach the
threshold with the best rest are dropped block by block.

Several independent codes make up for a vector that lies badly for one.

Vectors are joined on their caps and every pair is verified in double
precision.  Caps get narrower as the table grows, so that each holds about as
many unrelated vectors at any size.  Equal vectors are one row throughout, and
a pair that meets in several caps counts in the first one only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions.stats import regularized_beta
from tripwise.llm.components import smallest_reachable
from tripwise.llm.hashing import ranges
from tripwise.llm.neighbours import usable
from tripwise.session import stored

SIMILAR = 0.95
#: Unrelated vectors that a cap should hold, and the largest share of all that it may.
CAP_VECTORS, WIDEST_CAP = 0.1, 0.001
#: Independent codes, and caps of each that two vectors at the least similarity share on average.
CODES, SHARED_CAPS = 6, 2
#: A vector without a cap at the threshold takes those this near to its nearest, in steps to a similar vector.
SLACK = 0.5
#: Words of one short code at the most; more directions take more blocks.
MOST_WORDS = 1 << 14
#: Vectors compared with each other at once; a fuller cap is compared part by part.
PART_VECTORS = 2048
#: Shorter vectors are filled up with zeros, which leaves all angles as they are.
LEAST_WIDTH = 16
_CAPS_AT_ONCE, _VECTORS_AT_ONCE = 4096, 256


def _tail(x: float) -> float:
    return math.erfc(x / math.sqrt(2)) / 2


def _meeting_chance(edge: float, similar: float) -> float:
    """For two normal variables of correlation ``similar``: the chance that one exceeds ``edge`` if the other does."""
    x = np.linspace(edge, edge + 8, 2001)
    weight = np.exp(-(x**2 - edge**2) / 2)
    return float(sum(w * _tail((edge - similar * v) / math.sqrt(1 - similar**2)) for w, v in zip(weight, x)) / weight.sum())


class CapCode:
    """One random product code for vectors of one width, sized for a number of vectors."""

    def __init__(self, width: int, n_vectors: int, similar: float, seed: int):
        self.first, padded = width * CODES + seed, max(width, LEAST_WIDTH)
        share = min(WIDEST_CAP, CAP_VECTORS / max(1, n_vectors))
        low, high = 0.0, 1.0
        for _ in range(60):  # the inner product that this share of all directions has with a vector, or more
            middle = (low + high) / 2
            if regularized_beta((padded - 1) / 2, (padded - 1) / 2, (1 - middle) / 2) > share:
                low = middle
            else:
                high = middle
        self.threshold, self.slack = low, SLACK * math.sqrt(2 * (1 - similar) / padded)
        directions = SHARED_CAPS / _meeting_chance(low * math.sqrt(padded), min(similar, 1 - 1e-9)) / share
        blocks = max(2, math.ceil(math.log(directions, MOST_WORDS)))
        draw = np.random.default_rng([width, seed])
        self.turn = np.linalg.qr(draw.normal(size=(padded, padded)))[0][:width]
        self.edges = np.linspace(0, padded, blocks + 1).astype(int)
        self.words = []
        for first, last in zip(self.edges[:-1], self.edges[1:]):
            code = draw.normal(size=(math.ceil(directions ** (1 / blocks)), last - first))
            self.words.append(code / np.linalg.norm(code, axis=1, keepdims=True) * math.sqrt((last - first) / padded))

    def caps(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All caps that hold each of some unit vectors: the row of the vector and the number of the cap."""
        turned = unit @ self.turn
        near = [turned[:, first:last] @ code.T for first, last, code in zip(self.edges[:-1], self.edges[1:], self.words)]
        best = np.stack([x.max(axis=1) for x in near], axis=1)
        threshold = np.minimum(self.threshold, best.sum(axis=1) - self.slack)
        row, cap, reached = np.arange(len(unit)), np.full(len(unit), self.first, dtype=np.int64), np.zeros(len(unit))
        for k, x in enumerate(near):
            # words that reach the threshold at least with the best of all other blocks
            owner, word = np.nonzero(x >= (threshold - best.sum(axis=1) + best[:, k])[:, None])
            begin = np.searchsorted(owner, np.arange(len(unit) + 1))
            count = np.diff(begin)[row]
            taken, before = ranges(begin[row], count), np.repeat(np.arange(len(row)), count)
            total = reached[before] + x[owner[taken], word[taken]]
            holds = total + best[:, k + 1 :].sum(axis=1)[owner[taken]] >= threshold[owner[taken]]
            row, cap, reached = owner[taken][holds], (cap[before] * x.shape[1] + word[taken])[holds], total[holds]
        return row, cap


def unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Rows of equal width in double precision, scaled to length 1."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _listed(codes: dict[int, list[CapCode]]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), _VECTORS_AT_ONCE):
                batch = whole.slice(at, _VECTORS_AT_ONCE)
                widths = batch.column("embedding").value_lengths().to_numpy()
                for width in np.unique(widths):
                    rows = batch.take(pa.array(np.flatnonzero(widths == width)))
                    unit = unit_vectors(rows.column("embedding"))
                    row, cap = map(np.concatenate, zip(*(code.caps(unit) for code in codes[int(width)])))
                    yield pa.RecordBatch.from_arrays([rows.column("key").take(pa.array(row)), pa.array(cap)], names=["key", "cap"])

    return scan


def _met_before(caps: pa.ListArray, cap: int) -> np.ndarray:
    """Which pairs of vectors share a cap of a smaller number."""
    row = np.repeat(np.arange(len(caps)), caps.value_lengths().to_numpy())
    number = caps.flatten().to_numpy()
    row, number = row[number < cap], number[number < cap]
    _, column, uses = np.unique(number, return_inverse=True, return_counts=True)
    row, column = row[uses[column] > 1], column[uses[column] > 1]
    met = np.zeros((len(caps), len(caps)), dtype=bool)
    if len(column):
        column = np.unique(column, return_inverse=True)[1]
        for at in range(0, int(column.max()) + 1, _CAPS_AT_ONCE):
            here = (column >= at) & (column < at + _CAPS_AT_ONCE)
            holds = np.zeros((len(caps), _CAPS_AT_ONCE if column.max() >= _CAPS_AT_ONCE else int(column.max()) + 1), dtype=np.float32)
            holds[row[here], column[here] - at] = 1
            met |= holds @ holds.T > 0
    return met


def first_reached(link: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row that it reaches."""
    label = np.arange(len(link))
    while True:
        nearer = np.minimum(label, np.where(link, label[None, :], len(link)).min(axis=1))
        if (nearer == label).all():
            return label
        label = nearer


def _verify(similar: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                cap, low, high = (batch.column(c)[row].as_py() for c in ("cap", "low", "high"))
                members = batch.column("members")[row].values
                unit = unit_vectors(members.field("embedding"))
                link = unit @ unit.T >= similar
                np.fill_diagonal(link, False)
                if low != high:  # pairs within a part are compared where it meets itself
                    part = members.field("part").to_numpy()
                    link &= part[:, None] != part[None, :]
                tied = np.flatnonzero(link.any(axis=1))
                if not len(tied):
                    continue
                link, members = link[np.ix_(tied, tied)], members.take(pa.array(tied))
                fresh = link & ~_met_before(members.field("caps"), cap)
                keys = members.field("key").to_numpy()
                n_links = fresh @ members.field("copies").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(keys[first_reached(link)]), pa.array(n_links)], names=["a", "b", "n_links"])

    return scan


def near_vectors(embeddings: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``similar``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable over links, its own
    included) and ``kept`` (whether that is its own).  Pairs are found with
    high probability and verified exactly; equal vectors are always linked.
    Vectors that are null, zero, or hold a null or non-finite component are
    linked with nothing, and vectors of different widths never with each other.
    Rows that repeat an id are rows of their own; a null id counts as larger
    than all others.  Other columns are ignored.
    """
    vector = F.col("embedding")
    rows = stored(embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable(vector), F.xxhash64(vector)).alias("key")), "vector-keys")
    distinct = embeddings.filter(usable(vector)).groupBy(F.xxhash64(vector).alias("key")).agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min(F.col("vec_id").cast("long")).alias("first_id"))
    distinct = stored(distinct, "distinct-vectors")
    widths = distinct.groupBy(F.size("embedding").alias("width")).count().collect()
    codes = {r["width"]: [CapCode(r["width"], r["count"], similar, seed) for seed in range(CODES)] for r in widths}

    listed = stored(distinct.select("key", "embedding").mapInArrow(_listed(codes), "key long, cap long"), "vector-caps")
    shared = listed.groupBy("cap").count().filter("count > 1").select("cap", F.ceil(F.col("count") / PART_VECTORS).alias("parts"))
    caps = listed.join(shared, "cap").groupBy("key").agg(F.collect_list("cap").alias("caps"), F.collect_list("parts").alias("parts"))
    # a vector of a crowded cap visits the other parts of the cap, each pair of parts in a place of its own
    dealt = distinct.join(caps, "key").select("key", "copies", "embedding", "caps", F.explode(F.arrays_zip("caps", "parts")).alias("at"))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("key"), F.col("at.parts"))).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("at.parts") - 1)))
    member = F.struct("key", "copies", "embedding", "caps", "part")
    place = [F.col("at.caps").alias("cap"), F.size("embedding").alias("width"), F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")]
    meeting = dealt.groupBy(*place).agg(F.collect_list(member).alias("members"))
    found = stored(meeting.filter("size(members) > 1").mapInArrow(_verify(similar), "a long, b long, n_links long"), "vector-links")

    groups = smallest_reachable(found.filter("a != b")).withColumnRenamed("node", "key")
    linked = found.groupBy(F.col("a").alias("key")).agg(F.sum("n_links").alias("others"))
    known = distinct.select("key", "copies", "first_id").join(groups, "key", "left").join(linked, "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = known.join(smallest, "component").select("key", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    result = rows.join(known, "key", "left")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_embeddings(spark, sf_dir: str) -> DataFrame:
    """Every embedding with its group of near copies."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
