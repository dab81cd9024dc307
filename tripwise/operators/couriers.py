"""Distinct couriers over any span of days, from small stored summaries of each day.

A summary holds the exact orders of a territory and day and a sketch of its
couriers.  Sketches have a fixed greatest size and can be merged, so a span of
days is answered without reading its deliveries again.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: 2^12 counters: at most about 4 KB a sketch, with a standard error of 1.6%.
SKETCH_BITS = 12
SUMMARY_SCHEMA = "territory string, orders bigint, couriers binary, version bigint, day date"


def store_courier_days(rows: DataFrame, path: str, day: dt.date | None = None) -> None:
    """Add summaries of all days that ``rows`` hold, or renew a single ``day`` from them.

    Nothing is deleted: a day's newest version counts.  A renewed day that has
    no deliveries left gets a version without orders.  Rows without a request
    time are ignored.
    """
    rows = rows.withColumn("day", F.to_date("eater_request_timestamp_local")).filter("day IS NOT NULL")
    if day is not None:
        rows = rows.filter(F.col("day") == F.lit(day))
    summaries = rows.groupBy("territory", "day").agg(F.count("*").alias("orders"), F.hll_sketch_agg("driver_uuid", SKETCH_BITS).alias("couriers"))
    if day is not None:
        emptied = rows.sparkSession.range(1).select(F.lit(None).cast("string").alias("territory"), F.lit(day).alias("day"), F.lit(0).cast("long").alias("orders"), F.lit(None).cast("binary").alias("couriers"))
        summaries = summaries.union(emptied)
    summaries.withColumn("version", F.lit(time.time_ns())).repartition("day").write.partitionBy("day").mode("append").parquet(path)


def courier_days(spark: SparkSession, path: str) -> DataFrame:
    """The newest summary of each territory and day: ``territory``, ``day``, ``orders`` and ``couriers``."""
    versions = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    newest = versions.groupBy("day").agg(F.max("version").alias("version"))
    return versions.join(newest, ["day", "version"]).filter("orders > 0").select("territory", "day", "orders", "couriers")


def active_couriers(summaries: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Orders and about how many distinct couriers each territory had in the days up to each date.

    One row per territory, span and date up to the last summarised day, if the
    span holds any orders.  Each sketch is shuffled once, whatever the spans.
    """
    last = summaries.agg(F.max("day")).first()[0]
    ends = F.sequence("day", F.least(F.lit(last).cast("date"), F.date_add("day", max(spans) - 1)))
    own = lambda column: F.when(F.col("end_date") == F.col("day"), F.col(column)).alias(column)
    dates = summaries.withColumn("end_date", F.explode(ends)).select("territory", "end_date", own("orders"), own("couriers"))
    dates = dates.groupBy("territory", "end_date").agg(F.sum("orders").alias("orders"), F.first("couriers", ignorenulls=True).alias("couriers"))

    def span_totals(span: int):
        days = Window.partitionBy("territory").orderBy(F.unix_date("end_date")).rangeBetween(1 - span, 0)
        return F.struct(F.lit(span).alias("span_days"), F.sum("orders").over(days).alias("orders"), F.hll_union_agg("couriers").over(days).alias("couriers"))

    found = dates.select("territory", "end_date", F.array(*map(span_totals, spans)).alias("spans")).select("territory", "end_date", F.inline("spans")).filter("orders > 0")
    return found.select("territory", "end_date", "span_days", "orders", F.least(F.hll_sketch_estimate("couriers"), "orders").alias("couriers_approx"))
