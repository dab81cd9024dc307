"""The weekly trip table: completed Mexican deliveries of one week.

One row per matching combination of a completed final dispatch plan, its
trip record(s) and its city's strategy row(s); nothing is aggregated.  The
plan has a single fact-to-fact shuffle (dispatch plans to trips on the job
id); the city dimension is broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.config import DEFAULT_COUNTRY
from tripwise.functions.columns import as_date, day_start, iso_week_label, minutes_between

WEEKLY_COLUMNS = [
    "week_start_date",
    "week_year",
    "territory",
    "country_name",
    "workflow_uuid",
    "driver_uuid",
    "delivery_trip_uuid",
    "courier_flow",
    "restaurant_offered_timestamp_utc",
    "order_final_state_timestamp_local",
    "eater_request_timestamp_local",
    "geo_archetype",
    "merchant_surface",
    "pickup_distance_km",
    "dropoff_distance_km",
    "atd",
]

WEEKLY_DDL = """
    week_start_date DATE, week_year STRING, territory STRING, country_name STRING,
    workflow_uuid STRING, driver_uuid STRING, delivery_trip_uuid STRING, courier_flow STRING,
    restaurant_offered_timestamp_utc TIMESTAMP_NTZ, order_final_state_timestamp_local TIMESTAMP_NTZ,
    eater_request_timestamp_local TIMESTAMP_NTZ, geo_archetype STRING, merchant_surface STRING,
    pickup_distance_km DOUBLE, dropoff_distance_km DOUBLE, atd DOUBLE
"""

TRIP_COLUMNS = [
    "delivery_trip_uuid",
    "workflow_uuid",
    "driver_uuid",
    "courier_flow",
    "restaurant_offered_timestamp_utc",
    "order_final_state_timestamp_local",
    "eater_request_timestamp_local",
    "geo_archetype",
    "merchant_surface",
]


def distances_to_km(jobs: DataFrame) -> DataFrame:
    """Metres to km; the travel distance becomes the dropoff distance."""
    return jobs.withColumns({
        "pickup_distance_km": F.col("pickupdistance") / F.lit(1e3),
        "dropoff_distance_km": F.col("traveldistance") / F.lit(1e3),
    })


def completed_dispatches(dispatch_plans: DataFrame, keep_datestr: bool = False) -> DataFrame:
    """Final plans whose status is exactly 'completed', distances in km."""
    finals = dispatch_plans.filter(
        (F.col("isfinalplan") == F.lit(True)) & (F.col("delivery_status") == F.lit("completed"))
    )
    cols = ["jobuuid", "cityid", "pickup_distance_km", "dropoff_distance_km"] + (["datestr"] if keep_datestr else [])
    return distances_to_km(finals).select(*cols)


def trip_details(trip_records: DataFrame) -> DataFrame:
    """The nine trip columns the weekly table copies."""
    return trip_records.select(*TRIP_COLUMNS)


def city_region_join(dim_city: DataFrame, city_strategy: DataFrame) -> DataFrame:
    """Every city with its strategy rows (left join); both population columns kept under their own names."""
    cities = dim_city.withColumnRenamed("population_size", "city_population")
    regions = city_strategy.withColumnRenamed("population_size", "region_population")
    return cities.join(regions, "city_id", "left")


def city_info(dim_city: DataFrame, city_strategy: DataFrame, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Cities of one country with their strategy rows; a city without one keeps a null territory.

    Strategy rows repeat a city when it has several, and each repetition
    yields its own weekly row, as the load always did.
    """
    cities = dim_city.select("city_id", "country_name")
    if country is not None:
        cities = cities.filter(F.col("country_name") == F.lit(country))
    strategy = city_strategy.select("city_id", "territory")
    return cities.join(strategy, "city_id", "left")


def atd_minutes(df: DataFrame) -> DataFrame:
    """atd: fractional minutes from the eater request to the final state; may be zero or negative."""
    return df.withColumn(
        "atd", minutes_between(F.col("eater_request_timestamp_local"), F.col("order_final_state_timestamp_local")))


def dispatch_trip_join(jobs: DataFrame, trips: DataFrame) -> DataFrame:
    """Jobs with their trip rows on jobuuid = delivery_trip_uuid; repeated keys multiply rows."""
    return jobs.join(trips, jobs["jobuuid"] == trips["delivery_trip_uuid"], "inner")


def dispatch_city_join(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Rows with their city's country and territory (cities already restricted to one country)."""
    return df.join(cities, F.col("cityid") == F.col("city_id"), "inner")


def week_window(trips: DataFrame, run_date: dt.date) -> DataFrame:
    """Trips whose UTC offered date lies in [run_date - 7 days, run_date).

    Written as a timestamp range so it reaches the Parquet scan as pushed filters.
    """
    start = run_date - dt.timedelta(days=7)
    ts = F.col("restaurant_offered_timestamp_utc")
    return trips.filter((ts >= day_start(start)) & (ts < day_start(run_date)))


def _weekly_select(joined: DataFrame, week_start: F.Column, extra: tuple = ()) -> DataFrame:
    return joined.select(
        week_start.alias("week_start_date"),
        iso_week_label(week_start).alias("week_year"),
        "territory",
        "country_name",
        "workflow_uuid",
        "driver_uuid",
        "delivery_trip_uuid",
        "courier_flow",
        "restaurant_offered_timestamp_utc",
        "order_final_state_timestamp_local",
        "eater_request_timestamp_local",
        "geo_archetype",
        "merchant_surface",
        "pickup_distance_km",
        "dropoff_distance_km",
        minutes_between(F.col("eater_request_timestamp_local"), F.col("order_final_state_timestamp_local")).alias("atd"),
        *extra,
    )


def weekly_source_rows(dispatch_plans: DataFrame, trip_records: DataFrame, dim_city: DataFrame,
                       city_strategy: DataFrame, trips_filter=None, country: str = DEFAULT_COUNTRY,
                       keep_datestr: bool = False) -> DataFrame:
    """Completed final plans joined to their trips and their country's cities.

    The outer joins of the original statement become inner joins, because
    the week and country predicates reject their null sides; only the
    strategy join stays outer.
    """
    jobs = completed_dispatches(dispatch_plans, keep_datestr)
    trips = trip_details(trip_records)
    if trips_filter is not None:
        trips = trips_filter(trips)
    return dispatch_city_join(dispatch_trip_join(jobs, trips), city_info(dim_city, city_strategy, country))


week_window_filter = week_window


def weekly_delivery_metrics(dispatch_plans: DataFrame, trip_records: DataFrame, dim_city: DataFrame,
                            city_strategy: DataFrame, run_date, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The 16-column weekly trip table for one run date."""
    run_date = as_date(run_date)
    joined = weekly_source_rows(dispatch_plans, trip_records, dim_city, city_strategy,
                                trips_filter=lambda t: week_window(t, run_date), country=country)
    week_start = F.lit(run_date - dt.timedelta(days=7))
    return _weekly_select(joined, week_start)


def weekly_rows_for_schedule(dispatch_plans: DataFrame, trip_records: DataFrame, dim_city: DataFrame,
                             city_strategy: DataFrame, run_dates, country: str = DEFAULT_COUNTRY,
                             keep_datestr: bool = False) -> DataFrame:
    """The union of the weekly tables of several run dates, in one pass.

    Run dates on a weekly schedule share a weekday, so each offered date
    falls in the window of at most one of them: the run date is the offered
    date snapped back to that weekday, plus seven days.  This gives the same
    rows as loading each run date in turn, with one scan and one join.
    """
    dates = sorted({as_date(d) for d in run_dates})
    if len({d.weekday() for d in dates}) != 1:
        raise ValueError("run dates of a weekly schedule must share a weekday")
    first, last = dates[0], dates[-1]
    shift = dates[0].weekday()

    def window(trips: DataFrame) -> DataFrame:
        ts = F.col("restaurant_offered_timestamp_utc")
        return trips.filter(
            (ts >= day_start(first - dt.timedelta(days=7))) & (ts < day_start(last))
        )

    joined = weekly_source_rows(dispatch_plans, trip_records, dim_city, city_strategy,
                                trips_filter=window, country=country, keep_datestr=keep_datestr)
    offered = F.to_date(F.col("restaurant_offered_timestamp_utc"))
    # Days since the last schedule weekday on or before the offered date.
    back = F.pmod(F.weekday(offered) - F.lit(shift), F.lit(7))
    week_start = F.date_sub(offered, back.cast("int"))
    run_date = F.date_add(week_start, 7)
    joined = joined.filter(run_date.isin(*dates))
    return _weekly_select(joined, week_start, ("datestr",) if keep_datestr else ())
