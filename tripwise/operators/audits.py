"""Data-quality audits of the warehouse inputs, the export and the weather tables.

Each audit is an aggregation keyed by the entity it checks; pairs of rows
are never enumerated, so a job or trip with many rows costs its row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions.columns import year_month
from tripwise.operators.weekly import weekly_rows_for_schedule


def _completed_final(dispatch_plans: DataFrame) -> DataFrame:
    return dispatch_plans.filter(
        (F.col("isfinalplan") == F.lit(True)) & (F.col("delivery_status") == F.lit("completed"))
    )


def duplicate_final_plans(dispatch_plans: DataFrame) -> DataFrame:
    """Jobs with two or more completed final rows: rows, distinct rows, smallest city."""
    plans = _completed_final(dispatch_plans)
    # Repeated rows shrink to one per task before the first shuffle, so a busy job is never gathered whole.
    versions = plans.groupBy(*plans.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("jobuuid")
        .agg(F.sum("n").alias("plan_rows"), F.count(F.lit(1)).alias("distinct_plans"), F.min("cityid").alias("cityid"))
        .filter(F.col("plan_rows") >= 2)
        .select("jobuuid", F.col("plan_rows").cast("bigint"), F.col("distinct_plans").cast("bigint"),
                F.col("cityid").cast("bigint"))
    )


def weekly_join_gaps(dispatch_plans: DataFrame, trip_records: DataFrame, dim_city: DataFrame,
                     city_strategy: DataFrame) -> DataFrame:
    """Completed final plans lost or weakened by the weekly joins, per gap."""
    plans = _completed_final(dispatch_plans).select("jobuuid", "cityid")
    trip_ids = trip_records.select(F.col("delivery_trip_uuid").alias("__trip")).distinct()
    cities = dim_city.select(F.col("city_id").alias("__city")).distinct()
    with_strategy = city_strategy.select(F.col("city_id").alias("__strategy_city")).distinct()
    flagged = (
        plans.join(trip_ids, F.col("jobuuid") == F.col("__trip"), "left")
        .join(cities, F.col("cityid") == F.col("__city"), "left")
        .join(with_strategy, F.col("cityid") == F.col("__strategy_city"), "left")
    )
    gaps = F.array_compact(F.array(
        F.when(F.col("__trip").isNull(), F.lit("no_trip")),
        F.when(F.col("__city").isNull(), F.lit("no_city")),
        F.when(F.col("__city").isNotNull() & F.col("__strategy_city").isNull(), F.lit("no_territory")),
    ))
    return (
        flagged.select("jobuuid", F.explode(gaps).alias("gap"))
        .groupBy("gap")
        .agg(F.count(F.lit(1)).alias("gap_rows"), F.count_distinct("jobuuid").alias("gap_jobs"))
        .select("gap", F.col("gap_rows").cast("bigint"), F.col("gap_jobs").cast("bigint"))
    )


def trip_record_conflicts(trip_records: DataFrame, id_col: str = "delivery_trip_uuid") -> DataFrame:
    """Trips with several rows: rows, distinct versions, and columns whose values disagree.

    Repeated rows are counted before the first shuffle, so a trip with very
    many copies is never gathered in one task.  A column disagrees when its smallest and largest values
    differ, or when it is null in some versions and not in others (null
    counts as a value).
    """
    cols = trip_records.columns
    others = [c for c in cols if c != id_col]
    versions = trip_records.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    per_trip = versions.groupBy(id_col).agg(
        F.sum("__n").alias("record_rows"),
        F.count(F.lit(1)).alias("versions"),
        *[x for c in others for x in (
            F.min(c).alias(f"__lo_{c}"), F.max(c).alias(f"__hi_{c}"), F.count(c).alias(f"__nn_{c}"))],
    )
    conflicting = sum(
        (F.when((F.col(f"__lo_{c}") != F.col(f"__hi_{c}"))
                | ((F.col(f"__nn_{c}") > 0) & (F.col(f"__nn_{c}") < F.col("versions"))), 1).otherwise(0)
         for c in others),
        F.lit(0),
    )
    return per_trip.filter(F.col("record_rows") >= 2).select(
        id_col,
        F.col("record_rows").cast("bigint"),
        F.col("versions").cast("bigint"),
        conflicting.cast("bigint").alias("conflicting_columns"),
    )


def weather_coverage(interim: DataFrame, rain: DataFrame, temp: DataFrame) -> DataFrame:
    """Delivery territory-months whose rain or temperature readings are missing or repeated."""
    keys = interim.groupBy(
        F.col("territory"), year_month(F.col("restaurant_offered_timestamp_local")).alias("year_month")
    ).agg(F.count(F.lit(1)).alias("deliveries"))

    def readings(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy(
            F.col("territory").alias(f"__{name}_t"), F.col("year_month").alias(f"__{name}_m")
        ).agg(F.count(F.lit(1)).alias(f"{name}_rows"))

    r, t = readings(rain, "rain"), readings(temp, "temp")
    joined = keys.join(
        r,
        F.col("territory").eqNullSafe(F.col("__rain_t")) & F.col("year_month").eqNullSafe(F.col("__rain_m")),
        "left",
    ).join(
        t,
        F.col("territory").eqNullSafe(F.col("__temp_t")) & F.col("year_month").eqNullSafe(F.col("__temp_m")),
        "left",
    )
    return joined.select(
        "territory",
        "year_month",
        F.col("deliveries").cast("bigint"),
        F.coalesce(F.col("rain_rows"), F.lit(0)).cast("bigint").alias("rain_rows"),
        F.coalesce(F.col("temp_rows"), F.lit(0)).cast("bigint").alias("temp_rows"),
    ).filter((F.col("rain_rows") != 1) | (F.col("temp_rows") != 1))


def weekly_late_arrivals(dispatch_plans: DataFrame, trip_records: DataFrame, dim_city: DataFrame,
                         city_strategy: DataFrame, run_dates) -> DataFrame:
    """Per load week: selected rows, and those whose message landed on or after the run date."""
    rows = weekly_rows_for_schedule(dispatch_plans, trip_records, dim_city, city_strategy, run_dates,
                                    keep_datestr=True)
    landed = F.try_to_date(F.col("datestr"), "yyyy-MM-dd")
    run_date = F.date_add(F.col("week_start_date"), 7)
    late = landed.isNull() | (landed >= run_date)
    return rows.groupBy("week_start_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_total"),
        F.count_if(late).cast("bigint").alias("rows_late"),
    )


def export_weekly_reconciliation(weekly: DataFrame, export: DataFrame) -> DataFrame:
    """Trip-by-trip comparison of the weekly table and the raw export.

    The largest |export ATD - weekly atd| over all pairs of a trip equals
    max(max_e - min_w, max_w - min_e), so each side is reduced to four
    numbers per trip before one full outer join.
    """
    w = weekly.groupBy("delivery_trip_uuid").agg(
        F.count(F.lit(1)).alias("in_weekly"), F.min("atd").alias("w_min"), F.max("atd").alias("w_max")
    )
    e = export.groupBy("delivery_trip_uuid").agg(
        F.count(F.lit(1)).alias("in_export"), F.min("ATD").alias("e_min"), F.max("ATD").alias("e_max")
    )
    j = w.join(e, "delivery_trip_uuid", "full_outer")
    gap = F.when(
        F.col("w_min").isNotNull() & F.col("e_min").isNotNull(),
        F.greatest(F.col("e_max") - F.col("w_min"), F.col("w_max") - F.col("e_min")),
    )
    in_w = F.coalesce(F.col("in_weekly"), F.lit(0))
    in_e = F.coalesce(F.col("in_export"), F.lit(0))
    status = F.when((in_w > 0) & (in_e > 0), "both").when(in_w > 0, "weekly_only").otherwise("export_only")
    return j.select(
        "delivery_trip_uuid",
        in_w.cast("bigint").alias("in_weekly"),
        in_e.cast("bigint").alias("in_export"),
        gap.cast("double").alias("atd_gap"),
        status.alias("status"),
    )


def mondays(first, last) -> list[dt.date]:
    """Every date from first to last stepping seven days."""
    from tripwise.functions.columns import as_date

    d, end, out = as_date(first), as_date(last), []
    while d <= end:
        out.append(d)
        d += dt.timedelta(days=7)
    return out


def weekly_restatement(weekly: DataFrame) -> DataFrame:
    """Figures of each week and territory as first reported beside their settled values.

    Takes weekly rows with the landing date of their message.  A row was
    reported if it had landed by the end of its week; an invalid landing date
    counts as later.  Settled figures count each trip once, with the delivery
    time of its latest final state.  Rows are reduced to one per trip first,
    so that a busy territory is spread over many tasks.
    """
    group = ["week_start_date", "territory"]
    landed = F.when(F.col("datestr").rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.col("datestr").try_cast("date"))
    reported = F.coalesce(landed < F.date_add("week_start_date", 7), F.lit(False))
    last = F.when(F.col("atd").isNotNull(), F.struct("order_final_state_timestamp_local", "atd"))
    trips = weekly.withColumn("reported", reported).groupBy(*group, "delivery_trip_uuid").agg(
        F.count_if("reported").alias("reported_rows"),
        F.sum(F.when(F.col("reported"), F.col("atd"))).alias("reported_minutes"),
        F.count(F.when(F.col("reported"), F.col("atd"))).alias("reported_times"),
        F.max(last)["atd"].alias("settled"),
    )
    return trips.groupBy(*group).agg(
        F.sum("reported_rows").alias("reported_orders"),
        F.count("*").alias("settled_orders"),
        F.count_if(F.col("reported_rows") == 0).alias("late_orders"),
        F.sum(F.greatest(F.col("reported_rows") - 1, F.lit(0))).alias("repeated_rows"),
        F.try_divide(F.sum("reported_minutes"), F.sum("reported_times")).alias("reported_atd"),
        F.avg("settled").alias("settled_atd"),
    )
