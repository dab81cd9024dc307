"""How far the model's features in one month differ from those in another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.config import DATE_COLUMN, FEATURES
from tripwise.session import stored


def feature_drift(rows: DataFrame, features: list[str] = FEATURES, train_month: int = 3, test_month: int = 4) -> DataFrame:
    """Per feature, the share of nulls in both months and the distance between their values, from 0 to 1.

    Codes (``_encoded``) are compared by the share that would have to change
    its code, measures by the largest gap between their cumulative shares.
    Rows are counted per distinct value, and values are dealt out by range, so
    no task holds a whole feature.  Where a month has no rows, its share of
    nulls is null, and so is the distance where it has no values.
    """
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    month = F.month(DATE_COLUMN)
    counts = (
        rows.filter(month.isin(train_month, test_month)).select(month.alias("month"), F.inline(cells))
        .groupBy("feature", "value").agg(F.count_if(F.col("month") == train_month).alias("train"), F.count_if(F.col("month") == test_month).alias("test"))
    )
    dealt = stored(counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()), "feature-values")
    known = dealt.filter("value IS NOT NULL")

    # one row per feature and part: as many as the shuffle has partitions
    parts = known.groupBy("feature", "part").agg(F.sum("train").alias("part_train"), F.sum("test").alias("part_test"))
    whole = Window.partitionBy("feature")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    for side in ("train", "test"):
        parts = parts.withColumn(f"before_{side}", F.coalesce(F.sum(f"part_{side}").over(before), F.lit(0))).withColumn(f"all_{side}", F.sum(f"part_{side}").over(whole))
    up_to = Window.partitionBy("feature", "part").orderBy("value")
    placed = known.withColumn("up_to_train", F.sum("train").over(up_to)).withColumn("up_to_test", F.sum("test").over(up_to)).join(parts, ["feature", "part"])
    share = lambda count, side: F.try_divide(count, F.col(f"all_{side}"))
    gap = F.abs(share(F.col("before_train") + F.col("up_to_train"), "train") - share(F.col("before_test") + F.col("up_to_test"), "test"))
    moved = F.abs(share(F.col("train"), "train") - share(F.col("test"), "test")) / 2
    distances = placed.groupBy("feature").agg(F.when(F.col("feature").endswith("_encoded"), F.sum(moved)).otherwise(F.max(gap)).alias("distance"))

    nulls = lambda side: F.try_divide(F.sum(F.when(F.col("value").isNull(), F.col(side)).otherwise(0)), F.sum(side)).alias(f"{side}_null_share")
    shares = dealt.groupBy("feature").agg(nulls("train"), nulls("test"))
    names = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(shares, "feature", "left").join(distances, "feature", "left").select("feature", "train_null_share", "test_null_share", "distance")
