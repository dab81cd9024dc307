"""Equal-width histograms for many columns in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram_by_key(values: DataFrame, bounds: DataFrame, bins: int, key: str = "column_name") -> DataFrame:
    """Counts of ``values(key, value)`` in ``bins`` equal-width bins per key.

    ``bounds(key, lo, hi)`` gives each key's span.  Bin b covers
    [lo + (b-1)w, lo + bw), the last bin also holds hi; a constant span is
    widened to [lo - 0.5, hi + 0.5].  Empty bins appear with 0 rows.  The
    bounds table has one row per key, so it is broadcast to the scan.
    """
    span = (
        bounds.select(
            key,
            F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
            F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
        )
        .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    )
    lo, w = F.col("lo"), F.col("w")
    guess = (F.floor((F.col("value") - lo) / w) + 1).cast("int")
    adjusted = (
        F.when(F.col("value") < lo + (guess - 1) * w, guess - 1)
        .when(F.col("value") >= lo + guess * w, guess + 1)
        .otherwise(guess)
    )
    counts = (
        values.filter(F.col("value").isNotNull())
        .join(F.broadcast(span), key)
        .withColumn("bin", F.least(F.greatest(adjusted, F.lit(1)), F.lit(bins)))
        .groupBy(key, "bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    grid = span.select(
        key, "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    ).select(
        key,
        "bin",
        (lo + (F.col("bin") - 1) * w).alias("bin_low"),
        (lo + F.col("bin") * w).alias("bin_high"),
    )
    return (
        grid.join(counts, [key, "bin"], "left")
        .select(key, F.col("bin").cast("int").alias("bin"), "bin_low", "bin_high",
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
    )
