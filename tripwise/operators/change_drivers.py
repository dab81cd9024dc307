"""What drives the mean delivery time: changes from week to week, and slow segments.

A week's mean can rise because slow categories took a larger share of the
orders (mix), or because orders took longer within categories (pace).  Both
effects are measured halfway between the weeks, so they add up to the change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions.columns import monday_of
from tripwise.operators.outliers import valid_atd_filter, winsorize
from tripwise.session import stored


def atd_change_drivers(df: DataFrame, categories: list[str]) -> DataFrame:
    """Mix and pace effect, in minutes, of each category value on each week's mean ATD.

    A week is compared with the one before it and left out if either has no
    deliveries with an ATD.  A null value is a category of its own.  The
    deliveries are aggregated once for all categories; the rest works on
    weekly totals.
    """
    values = F.array(*[F.struct(F.lit(c).alias("category_name"), F.col(c).alias("category_value")) for c in categories])
    weekly = (
        df.filter(F.col("ATD").isNotNull() & F.col("eater_request_timestamp_local").isNotNull())
        .select(monday_of(F.col("eater_request_timestamp_local")).alias("week"), "ATD", F.inline(values))
        .groupBy("category_name", "category_value", "week").agg(F.count("*").alias("n"), F.sum("ATD").alias("minutes"))
    )
    # each total counts for its own week and, as the earlier one, for the next
    roles = F.array(
        F.struct(F.col("week"), F.lit(0).cast("long").alias("n0"), F.lit(0.0).alias("minutes0"), F.col("n").alias("n1"), F.col("minutes").alias("minutes1")),
        F.struct(F.date_add("week", 7).alias("week"), F.col("n").alias("n0"), F.col("minutes").alias("minutes0"), F.lit(0).cast("long").alias("n1"), F.lit(0.0).alias("minutes1")),
    )
    totals = ["n0", "minutes0", "n1", "minutes1"]
    pairs = weekly.select("category_name", "category_value", F.inline(roles)).groupBy("category_name", "category_value", "week").agg(*[F.sum(c).alias(c) for c in totals])
    week = Window.partitionBy("category_name", "week")
    pairs = pairs.withColumns({f"all_{c}": F.sum(c).over(week) for c in totals}).filter("all_n0 > 0 AND all_n1 > 0")

    share0, share1 = F.col("n0") / F.col("all_n0"), F.col("n1") / F.col("all_n1")
    mean0, mean1 = F.try_divide("minutes0", "n0"), F.try_divide("minutes1", "n1")
    mean0, mean1 = F.coalesce(mean0, mean1), F.coalesce(mean1, mean0)
    overall = F.col("all_minutes0") / F.col("all_n0") + F.col("all_minutes1") / F.col("all_n1")
    return pairs.select(
        "week", "category_name", "category_value", F.col("n1").alias("orders"),
        ((share1 - share0) * (mean0 + mean1 - overall) / 2).alias("mix_effect"),
        ((mean1 - mean0) * (share0 + share1) / 2).alias("pace_effect"),
    )


def slow_segments(deliveries: DataFrame, categories: list[str]) -> DataFrame:
    """Minutes that each combination of category values loses against the overall mean ATD.

    All choices of one or more categories are searched; those not chosen are
    null.  Deliveries with a null in a chosen category are left out of that
    choice.  Only deliveries with an ATD above zero count, repeated rows once,
    and ATD is clipped at its 1st and 99th percentile.  They are first
    aggregated to one row per combination of all categories; the smaller
    combinations are sums of those.
    """
    valid = stored(valid_atd_filter(deliveries).dropDuplicates().select(*categories, "ATD"), "valid-deliveries")
    clipped = winsorize(valid, ["ATD"])
    finest = stored(clipped.groupBy(*categories).agg(F.count("*").alias("n"), F.sum("ATD").alias("minutes")), "segments")
    mean = finest.agg(F.try_divide(F.sum("minutes"), F.sum("n"))).first()[0]
    unchosen = [F.grouping(c).cast("int").alias(f"without_{k}") for k, c in enumerate(categories)]
    found = finest.cube(*categories).agg(F.sum("n").alias("orders"), F.sum("minutes").alias("minutes"), *unchosen)
    for k, c in enumerate(categories):
        found = found.filter((F.col(f"without_{k}") == 1) | F.col(c).isNotNull())
    found = found.filter(" + ".join(f"without_{k}" for k in range(len(categories))) + f" < {len(categories)}")
    return found.select(*categories, "orders", (F.col("minutes") / F.col("orders")).alias("mean_atd"), (F.col("minutes") - F.col("orders") * F.lit(mean)).alias("excess_minutes"))
