"""Mix the sources of a corpus to target weights, by thresholds on a hash of each document.

A source whose target is 2.3 times its size takes every document twice and
0.3 of its words a third time.  Which documents make up such a remainder is
decided by a threshold on their hash: a histogram of words by source and
leading hash bits finds the bucket in which the budget runs out, and only
that bucket is refined by the next bits.  No document is sorted, and the
table of thresholds has one row per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.session import stored

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source is taken at most this many times over.
MOST_REPEATS = 3
_DIGIT_BITS, _DIGITS = 12, 3


def _hash() -> Column:
    """The 36 leading hash bits that decide about a document."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _DIGIT_BITS * _DIGITS)


def _sized(docs: DataFrame) -> DataFrame:
    """Id, source, words and hash per document."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size"), _hash().alias("hash"))


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Words each source should give: its weight's share of all words, at most ``most`` times its own.

    What a full source can't take goes to the others by weight.  The common
    level of words per unit of weight is then the largest of the levels
    reached when the sources fill up one after the other.
    """
    by_name, everything = Window.orderBy(F.asc_nulls_last("source")), Window.partitionBy()
    filled = Window.orderBy(F.col("room") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    nothing = F.lit(0.0)
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1))
        .withColumn("room", F.col("source_size") * F.lit(float(most)))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(filled), nothing))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), nothing))
        .withColumn("level", F.max(F.col("left") / F.col("open_weight")).over(everything))
        .select("source", "source_size", F.least("room", F.col("level") * F.col("weight")).alias("target"))
    )


def hash_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: how often all its documents are taken, and below which hash once more."""
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = targets.withColumn("repeats", repeats.cast("int")).withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size")).withColumn("bucket", F.lit(0).cast("long"))
    so_far = Window.partitionBy("source").orderBy("bucket")
    for digit in range(1, _DIGITS + 1):
        rest = _DIGIT_BITS * (_DIGITS - digit)
        open_bucket = found.select(F.col("source").alias("of"), F.col("bucket").alias("within"), "budget").filter("budget > 0")
        inside = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("hash", rest + _DIGIT_BITS) == F.col("within"))
        boundary = (
            sized.join(open_bucket, inside)
            .groupBy("source", F.shiftright("hash", rest).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
            .withColumn("before", F.sum("words").over(so_far) - F.col("words"))
            .filter("before < budget and budget <= before + words")
            .select(F.col("source").alias("of"), F.col("bucket").alias("next_bucket"), (F.col("budget") - F.col("before")).alias("next_budget"), "words")
        )
        found = found.drop("bucket", "budget", "words").join(boundary, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "repeats",
            F.coalesce("next_bucket", F.lit(0)).alias("bucket"), F.coalesce("next_budget", F.lit(0.0)).alias("budget"), F.coalesce("words", F.lit(0)).alias("words"),
        )
    nearest = F.when((F.col("budget") > 0) & (F.col("budget") * 2 >= F.col("words")), 1).otherwise(0)
    return found.select("source", "source_size", "target", "repeats", (F.col("bucket") + nearest).alias("below"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words its source should give) and
    ``copies``.  A source misses its target by half a document at most, the
    one at its threshold.  Null texts have no words, null sources form one
    source that comes last, rows equal in id and text are taken together,
    and other columns are ignored.
    """
    sized = stored(_sized(docs), "document-sizes")
    thresholds = hash_thresholds(sized, source_targets(sized, weights, most)).withColumnRenamed("source", "of")
    copies = F.col("repeats") + (F.col("hash") < F.col("below")).cast("int")
    return sized.join(thresholds, F.col("source").eqNullSafe(F.col("of"))).select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def draw_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """The mix itself: the rows of ``docs`` with all their columns, each as often as ``mix_sources`` says."""
    sized = stored(_sized(docs), "document-sizes")
    thresholds = hash_thresholds(sized, source_targets(sized, weights, most)).withColumnRenamed("source", "of")
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").cast("string").alias("source"), _hash().alias("hash"))
    copies = F.col("repeats") + (F.col("hash") < F.col("below")).cast("int")
    drawn = rows.join(thresholds, F.col("source").eqNullSafe(F.col("of"))).select("doc", copies.alias("copies")).filter("copies > 0")
    return drawn.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def mixed_documents(spark, sf_dir: str) -> DataFrame:
    """Words that a mix weighted 5, 2, 1 by source takes from every document."""
    mix = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
