"""The production path between named warehouse tables: scheduled weekly loads, then the processed table.

Source tables are read by name.  The weekly table keeps its files in a
location of its own, so it outlives the session that wrote it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.config import DEFAULT_COUNTRY
from tripwise.functions.columns import as_date
from tripwise.operators.audits import mondays
from tripwise.operators.cleaning import utc_to_local
from tripwise.operators.features import PROCESSED_FEATURES, delivery_features, fit_category_dictionary
from tripwise.operators.weekly import WEEKLY_COLUMNS, weekly_delivery_metrics
from tripwise.plans.weekly_jobs import SCHEDULE_FIRST, SCHEDULE_LAST, load_weeks
from tripwise.session import stored, work_dir
from tripwise.sources.dispatch_store import create_dispatch_store, store_landed_days
from tripwise.sources.readers import path_exists, scan_table
from tripwise.sources.sinks import create_weekly_table, overwrite_week
from tripwise.sources.tables import read_table

WAREHOUSE_SOURCES = ["dispatch_plans", "trip_records", "dim_city", "city_strategy"]

# Weekly columns under the names of the interim deliveries.
_INTERIM_NAMES = {"atd": "ATD", "pickup_distance_km": "pickup_distance", "dropoff_distance_km": "dropoff_distance"}
_INTERIM_COLUMNS = [
    "delivery_trip_uuid", "territory", "country_name", "workflow_uuid", "driver_uuid", "courier_flow", "geo_archetype",
    "merchant_surface", "order_final_state_timestamp_local", "eater_request_timestamp_local", "pickup_distance",
    "dropoff_distance", "ATD", "restaurant_offered_timestamp_local",
]


def register_sources(spark: SparkSession, database: str, source_dir: str) -> None:
    """Give the weekly load's source files table names in a database; names already taken stay."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in WAREHOUSE_SOURCES:
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.catalog.createTable(f"{database}.{name}", f"{source_dir.rstrip('/')}/{name}.parquet", "parquet")


def landed_before(run_date: dt.date) -> Column:
    """Whether a message's ``datestr`` is a valid date before the run date; the text comparison reaches the scan."""
    landed = F.col("datestr")
    return (landed < f"{run_date:%Y-%m-%d}") & landed.rlike(r"^\d{4}-\d{2}-\d{2}\z") & landed.try_cast("date").isNotNull()


def scheduled_weekly_load(spark: SparkSession, run_date, database: str, target: str, location: str,
                          country: str = DEFAULT_COUNTRY) -> None:
    """One scheduled run: load the week before the run date from the messages that had landed by then.

    Messages landed since the last run first join the store of completed
    dispatches, whose files lie beside the target's.  The week's trips then
    move to the store's buckets, and the history stays where it is.  The
    target is created if absent, or found again by its location; the week's
    rows are replaced, so a run can be repeated.
    """
    run_date = as_date(run_date)
    plans, trips, cities, strategy = (scan_table(spark, f"{database}.{name}") for name in WAREHOUSE_SOURCES)
    store = f"{target}_dispatches"
    create_dispatch_store(spark, store, f"{location.rstrip('/')}_dispatches")
    store_landed_days(spark, plans, store, landed_before(run_date))
    create_weekly_table(spark, target, location)
    rows = weekly_delivery_metrics(scan_table(spark, store).filter(landed_before(run_date)), trips, cities, strategy, run_date, country)
    overwrite_week(spark, rows, target, run_date - dt.timedelta(days=7))


def scheduled_weekly_loads_job(spark: SparkSession, source_dir: str, first=SCHEDULE_FIRST, last=SCHEDULE_LAST) -> DataFrame:
    """Replay every Monday's run from first to last into a new table; returns the table."""
    root = work_dir(spark, "scheduled-loads")
    database = f"warehouse_{root.rsplit('-', 1)[-1]}"
    register_sources(spark, database, source_dir)
    for run_date in mondays(first, last):
        scheduled_weekly_load(spark, run_date, database, f"{database}.weekly_delivery_metrics", f"{root}/weekly")
    return scan_table(spark, f"{database}.weekly_delivery_metrics").select(*WEEKLY_COLUMNS)


def weekly_to_interim(weekly: DataFrame) -> DataFrame:
    """Complete weekly rows in the form of cleaned deliveries, with their week."""
    complete = weekly.select(*WEEKLY_COLUMNS).dropna().withColumnsRenamed(_INTERIM_NAMES)
    return utc_to_local(complete).select("week_start_date", *_INTERIM_COLUMNS)


def _content(df: DataFrame, *keys: str) -> DataFrame:
    """Rows and an order-free sum of row hashes per key: other contents give another pair."""
    row = F.xxhash64(*df.columns).cast("decimal(38,0)")
    return df.groupBy(*keys).agg(F.count("*").alias("rows"), F.sum(row).cast("string").alias("content"))


def refresh_processed(spark: SparkSession, weekly: DataFrame, rain: DataFrame, temp: DataFrame, path: str) -> list[dt.date]:
    """Bring the processed table at ``path`` up to date with the weekly table; returns the weeks computed.

    Only weeks whose rows changed since the last refresh are computed again.
    If the weather or the set of category values changed, all weeks are, as
    codes are ranks among all values.  What a week was computed from is noted
    after its rows are written, so a refresh that stopped half-way is repaired
    by the next one.
    """
    interim = weekly_to_interim(weekly)
    dictionary = stored(fit_category_dictionary(interim), "category-dictionary")
    shared = [r["content"] for df in (dictionary, rain, temp) for r in _content(df).collect()]
    basis = F.sha2(F.concat_ws("|", F.lit("|".join(str(x) for x in shared)), "rows", "content"), 256)
    weeks = {r["week_start_date"]: r["basis"] for r in _content(interim, "week_start_date").select("week_start_date", basis.alias("basis")).collect()}
    known = {}
    if path_exists(spark, f"{path}/weeks"):
        known = {r["week_start_date"]: r["basis"] for r in spark.read.parquet(f"{path}/weeks").collect()}
    changed = sorted(w for w in weeks if known.get(w) != weeks[w])
    if changed:
        rows = delivery_features(interim.filter(F.col("week_start_date").isin(changed)), rain, temp, dictionary)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week_start_date").parquet(f"{path}/rows")
    if weeks != known:
        spark.createDataFrame(sorted(weeks.items()), "week_start_date date, basis string").coalesce(1).write.mode("overwrite").parquet(f"{path}/weeks")
    return changed


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """The processed table of the last refresh, without weeks that have since become empty."""
    weeks = [r[0] for r in spark.read.parquet(f"{path}/weeks").select("week_start_date").collect()]
    columns = [*_INTERIM_COLUMNS, *PROCESSED_FEATURES]
    if not weeks:
        raise ValueError(f"no complete weekly rows have been processed at {path}")
    return spark.read.parquet(f"{path}/rows").filter(F.col("week_start_date").isin(weeks)).select(*columns)


def warehouse_to_processed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the schedule's weeks into a new weekly table and derive the processed table from it."""
    root = work_dir(spark, "warehouse")
    table = f"weekly_{root.rsplit('-', 1)[-1]}"
    create_weekly_table(spark, table, f"{root}/weekly")
    load_weeks(spark, source_dir, table, mondays(SCHEDULE_FIRST, SCHEDULE_LAST))
    rain, temp = read_table(spark, source_dir, "weather_rain"), read_table(spark, source_dir, "weather_temp")
    refresh_processed(spark, scan_table(spark, table), rain, temp, f"{root}/processed")
    return read_processed(spark, f"{root}/processed")
