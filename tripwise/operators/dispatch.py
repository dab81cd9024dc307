"""Dispatch quality: estimates, repeated attempts, couriers' load and outlying delivery times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.config import DEFAULT_COUNTRY
from tripwise.functions.columns import minutes_between, monday_of
from tripwise.functions.quantiles import exact_quantiles, holds_median
from tripwise.operators.cleaning import clean_deliveries, type_export
from tripwise.operators.weekly import city_info, dispatch_city_join, dispatch_trip_join, trip_details


def _was_completed() -> Column:
    return F.coalesce(F.col("isfinalplan") & (F.col("delivery_status") == "completed"), F.lit(False))


def _trip_minutes() -> Column:
    return minutes_between(F.col("eater_request_timestamp_local"), F.col("order_final_state_timestamp_local"))


def estimate_accuracy(dispatch_plans: DataFrame, trip_records: DataFrame, dim_city: DataFrame,
                      city_strategy: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Per offer week and territory, how far delivery times lie above the estimate given at dispatch.

    Rows are counted per distinct error first, so that no task holds all rows
    of a busy territory, and the median stays exact.
    """
    estimates = dispatch_plans.filter(_was_completed()).select("jobuuid", "cityid", "estimated_delivery_time")
    trips = trip_details(trip_records).filter(F.col("restaurant_offered_timestamp_utc").isNotNull())
    rows = dispatch_city_join(dispatch_trip_join(estimates, trips), city_info(dim_city, city_strategy, country))
    errors = rows.select(
        monday_of(F.col("restaurant_offered_timestamp_utc")).alias("week_start_date"), "territory",
        (_trip_minutes() - F.col("estimated_delivery_time")).alias("error"),
    ).filter(F.col("error").isNotNull())
    keys = ["week_start_date", "territory"]
    counted = errors.groupBy(*keys, "error").agg(F.count("*").alias("n"))
    error, n = F.col("error"), F.col("n")
    return counted.withColumn("middle", holds_median(keys, error, n)).groupBy(*keys).agg(
        F.sum("n").alias("orders"),
        (F.sum(error * n) / F.sum("n")).alias("mean_error"),
        F.avg(F.when(F.col("middle"), error)).alias("median_error"),
        (F.sum(F.abs(error) * n) / F.sum("n")).alias("mean_abs_error"),
        (F.sum(F.when(error > 0, n).otherwise(0)) / F.sum("n")).alias("late_share"),
    )


def dispatch_attempts(dispatch_plans: DataFrame, trip_records: DataFrame) -> DataFrame:
    """Per number of dispatch attempts: jobs, share completed, mean pickup distance and median delivery time.

    Identical rows count once.  Distances and times are those of completed
    jobs, one mean value per job.
    """
    jobs = dispatch_plans.distinct().groupBy("jobuuid").agg(
        F.count("*").alias("attempts"), F.max(_was_completed()).alias("completed"),
        (F.avg(F.when(_was_completed(), F.col("pickupdistance"))) / 1000).alias("pickup_km"))
    times = trip_records.distinct().groupBy("delivery_trip_uuid").agg(F.avg(_trip_minutes()).alias("trip_atd"))
    timed = jobs.join(times, jobs["jobuuid"] == times["delivery_trip_uuid"], "left")
    counted = timed.groupBy("attempts", F.when(F.col("completed"), F.col("trip_atd")).alias("atd")).agg(
        F.count("*").alias("n"), F.count_if("completed").alias("n_completed"),
        F.sum("pickup_km").alias("km"), F.count("pickup_km").alias("n_km"))
    return counted.withColumn("middle", holds_median(["attempts"], F.col("atd"), F.col("n"))).groupBy("attempts").agg(
        F.sum("n").alias("jobs"), (F.sum("n_completed") / F.sum("n")).alias("completed_share"),
        F.try_divide(F.sum("km"), F.sum("n_km")).alias("mean_pickup_km"),
        F.avg(F.when(F.col("middle"), F.col("atd"))).alias("median_atd"))


def atd_outlier_diagnosis(export: DataFrame, trip_records: DataFrame, dispatch_plans: DataFrame,
                          whisker: float = 1.5) -> DataFrame:
    """Cleaned deliveries with an outlying delivery time, and which suspected causes fit each.

    What is outlying follows from the quartiles of the whole typed export, as in
    its box statistics, rows that cleaning drops included.  Messages and trip records are reduced to one row per trip before the
    joins, so repeated ones never repeat a delivery.
    """
    interim = clean_deliveries(export)
    quartiles = exact_quantiles(type_export(export), ["ATD"], [0.25, 0.75])["ATD"]["values"] or (0.0, 0.0)
    reach = whisker * (quartiles[1] - quartiles[0])
    atd = F.col("ATD")
    outliers = interim.filter((atd < quartiles[0] - reach) | (atd > quartiles[1] + reach))
    plans = dispatch_plans.groupBy("jobuuid").agg(F.max(_was_completed()).alias("completed"))
    records = trip_records.groupBy(F.col("delivery_trip_uuid").alias("recorded")).agg(
        F.min(_trip_minutes()).alias("shortest"), F.max(_trip_minutes()).alias("longest"))
    offered = F.col("restaurant_offered_timestamp_local")
    clock_fault = (offered < F.col("eater_request_timestamp_local")), (F.col("order_final_state_timestamp_local") < offered)
    differs = F.greatest(F.abs(F.col("shortest") - atd), F.abs(F.col("longest") - atd)) > 0.01
    no = F.lit(False)
    return (
        outliers.join(plans, F.col("delivery_trip_uuid") == F.col("jobuuid"), "left")
        .join(records, F.col("delivery_trip_uuid") == F.col("recorded"), "left")
        .select("delivery_trip_uuid", "ATD", (F.coalesce(clock_fault[0], no) | F.coalesce(clock_fault[1], no)).alias("clock_fault"),
                F.coalesce(~F.col("completed"), no).alias("never_completed"), F.coalesce(differs, no).alias("record_differs"))
    )


def courier_workload(trip_records: DataFrame, zone: str = "America/Mexico_City") -> DataFrame:
    """Per courier: orders, their minutes, minutes with an open order, and most orders open at once.

    Orders become start and end events.  Running totals are kept per courier
    and day and carried over from the days before, so that an account shared
    by many people spreads over as many tasks as it has days.
    """
    start = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("restaurant_offered_timestamp_utc"))
    orders = trip_records.select("driver_uuid", "delivery_trip_uuid", start.alias("start"), F.col("order_final_state_timestamp_local").alias("end")) \
        .dropna(subset=["driver_uuid", "start", "end"]).groupBy("driver_uuid", "delivery_trip_uuid").agg(F.min("start").alias("start"), F.max("end").alias("end")) \
        .filter("start < end")

    def seconds(begin: Column, end: Column) -> Column:
        return (end - begin).cast("interval second").cast("decimal(24,6)")

    def minutes(total: Column) -> Column:
        return (total * 1000000).cast("bigint").cast("double") / F.lit(6e7)

    events = orders.select("driver_uuid", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), seconds(F.col("start"), F.col("end")).alias("length")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(None).cast("decimal(24,6)").alias("length")),
    )).alias("event")).select("driver_uuid", "event.*")
    moments = events.groupBy("driver_uuid", F.to_date("at").alias("day"), "at").agg(
        F.sum("change").alias("change"), F.count("length").alias("begun"), F.sum("length").alias("length"))
    by_day = Window.partitionBy("driver_uuid").orderBy("day")
    days = moments.groupBy("driver_uuid", "day").agg(F.sum("change").alias("day_change"), F.min("at").alias("first")).select(
        "driver_uuid", "day", (F.sum("day_change").over(by_day) - F.col("day_change")).alias("open_before"), F.lead("first").over(by_day).alias("next_day"))
    in_day = Window.partitionBy("driver_uuid", "day").orderBy("at")
    spans = moments.join(days, ["driver_uuid", "day"]).withColumns({
        "open": F.col("open_before") + F.sum("change").over(in_day),
        "until": F.coalesce(F.lead("at").over(in_day), F.col("next_day")),
    })
    busy = F.when(F.col("open") > 0, seconds(F.col("at"), F.col("until")))
    return spans.groupBy("driver_uuid").agg(
        F.sum("begun").alias("orders"), minutes(F.sum("length")).alias("order_minutes"),
        minutes(F.sum(busy)).alias("busy_minutes"), F.max("open").alias("max_open"))
