"""Weekly load jobs: one week, an idempotent incremental load, a resumable backfill, audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.config import DEFAULT_COUNTRY
from tripwise.functions.columns import as_date
from tripwise.operators import audits
from tripwise.operators.weekly import WEEKLY_COLUMNS, weekly_delivery_metrics, weekly_rows_for_schedule
from tripwise.session import work_dir
from tripwise.sources.sinks import append_rows, clear_week, create_weekly_table, overwrite_week
from tripwise.sources.tables import read_table, warehouse_tables

DEFAULT_RUN_DATE = dt.date(2025, 3, 17)
SCHEDULE_FIRST = dt.date(2025, 3, 3)
SCHEDULE_LAST = dt.date(2025, 5, 5)


def weekly_delivery_metrics_job(spark: SparkSession, source_dir: str, run_date=DEFAULT_RUN_DATE,
                                country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The weekly trip table of one run date."""
    t = warehouse_tables(spark, source_dir)
    return weekly_delivery_metrics(t.dispatch_plans, t.trip_records, t.dim_city, t.city_strategy, run_date, country)


def load_week(spark: SparkSession, source_dir: str, table: str, run_date, country: str = DEFAULT_COUNTRY,
              mode: str = "replace") -> None:
    """Compute one run date's rows and replace that week's partition of the table.

    ``mode='append'`` adds the rows instead, as a plain insert would; a
    rerun then duplicates the week, so replace is the default.
    """
    run_date = as_date(run_date)
    rows = weekly_delivery_metrics_job(spark, source_dir, run_date, country)
    if mode == "append":
        append_rows(spark, rows, table)
    elif mode == "replace":
        overwrite_week(spark, rows, table, run_date - dt.timedelta(days=7))
    else:
        raise ValueError("mode must be 'replace' or 'append'")


def weekly_incremental_load(spark: SparkSession, source_dir: str, table: str, location: str, run_dates,
                            country: str = DEFAULT_COUNTRY, mode: str = "replace") -> DataFrame:
    """Create the table if absent, then load each run date in turn; with replace, reruns are idempotent."""
    create_weekly_table(spark, table, location)
    for d in run_dates:
        load_week(spark, source_dir, table, d, country, mode)
    return spark.table(table).select(*WEEKLY_COLUMNS)


def weekly_incremental_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten Monday loads, then 2025-03-17 again, into a fresh table; returns the table."""
    root = work_dir(spark, "weekly-table")
    table = f"weekly_delivery_metrics_{root.rsplit('-', 1)[-1]}"
    dates = audits.mondays(SCHEDULE_FIRST, SCHEDULE_LAST) + [dt.date(2025, 3, 17)]
    return weekly_incremental_load(spark, source_dir, table, f"{root}/table", dates)


class StopRequested(Exception):
    """Raised by a backfill hook to simulate (or request) a stop between weeks."""


def _completed_weeks(spark: SparkSession, ledger: str) -> set[dt.date]:
    try:
        rows = spark.read.parquet(ledger).select("week_start_date").distinct().collect()
    except Exception as exc:  # an absent ledger means nothing is complete yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return set()
        raise
    return {r["week_start_date"] for r in rows}


def load_weeks(spark: SparkSession, source_dir: str, table: str, run_dates,
               country: str = DEFAULT_COUNTRY) -> None:
    """Replace several week partitions with one scan of the facts.

    Each week is first emptied, then the rows of all the weeks, computed
    in a single pass, are appended.  Rerunning the call gives the same
    table, so a chunk interrupted between the two steps is repaired by
    running it again.
    """
    dates = sorted({as_date(d) for d in run_dates})
    for d in dates:
        clear_week(spark, table, d - dt.timedelta(days=7))
    t = warehouse_tables(spark, source_dir)
    rows = weekly_rows_for_schedule(t.dispatch_plans, t.trip_records, t.dim_city, t.city_strategy, dates, country)
    append_rows(spark, rows, table)


def weekly_backfill(spark: SparkSession, source_dir: str, table: str, location: str, ledger: str,
                    first=SCHEDULE_FIRST, last=SCHEDULE_LAST, country: str = DEFAULT_COUNTRY,
                    after_week=None, weeks_per_pass: int = 4) -> DataFrame:
    """Load every weekly run date from first to last, resuming after a stop.

    Weeks not yet in the ledger are loaded ``weeks_per_pass`` at a time, so
    a long backfill scans the facts once per chunk rather than once per
    week.  A week counts as done only once its chunk is fully written and
    a row for it is appended to the ledger; on restart, weeks in the
    ledger are skipped and any other week is replaced in full.
    """
    create_weekly_table(spark, table, location)
    done = _completed_weeks(spark, ledger)
    pending = [d for d in audits.mondays(first, last) if d - dt.timedelta(days=7) not in done]
    for i in range(0, len(pending), max(1, weeks_per_pass)):
        chunk = pending[i:i + max(1, weeks_per_pass)]
        load_weeks(spark, source_dir, table, chunk, country)
        starts = [d - dt.timedelta(days=7) for d in chunk]
        spark.createDataFrame([(w, dt.datetime.now()) for w in starts], "week_start_date date, loaded_at timestamp") \
            .coalesce(1).write.mode("append").parquet(ledger)
        if after_week is not None:
            for w in starts:
                after_week(w)
    return spark.table(table).select(*WEEKLY_COLUMNS)


def weekly_backfill_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the ten Mondays of the schedule into a fresh table."""
    root = work_dir(spark, "weekly-backfill")
    table = f"weekly_backfill_{root.rsplit('-', 1)[-1]}"
    return weekly_backfill(spark, source_dir, table, f"{root}/table", f"{root}/ledger")


def schedule_rows(spark: SparkSession, source_dir: str, first=SCHEDULE_FIRST, last=SCHEDULE_LAST,
                  keep_datestr: bool = False) -> DataFrame:
    """All weekly rows of the schedule in one pass (equal to loading each week)."""
    t = warehouse_tables(spark, source_dir)
    return weekly_rows_for_schedule(t.dispatch_plans, t.trip_records, t.dim_city, t.city_strategy,
                                    audits.mondays(first, last), keep_datestr=keep_datestr)


def weekly_late_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = warehouse_tables(spark, source_dir)
    return audits.weekly_late_arrivals(t.dispatch_plans, t.trip_records, t.dim_city, t.city_strategy,
                                       audits.mondays(SCHEDULE_FIRST, SCHEDULE_LAST))


def weekly_join_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = warehouse_tables(spark, source_dir)
    return audits.weekly_join_gaps(t.dispatch_plans, t.trip_records, t.dim_city, t.city_strategy)


def duplicate_final_plans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_final_plans(read_table(spark, source_dir, "dispatch_plans"))


def trip_record_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.trip_record_conflicts(read_table(spark, source_dir, "trip_records"))


def weekly_territory_kpis(weekly: DataFrame, long_km: float = 10.0) -> DataFrame:
    """Orders, active couriers, mean ATD and long-delivery share per week and territory."""
    return weekly.groupBy("week_start_date", "territory").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_distinct("driver_uuid").cast("bigint").alias("couriers"),
        F.avg("atd").alias("mean_atd"),
        F.avg(F.when(F.col("dropoff_distance_km") > long_km, 1.0).otherwise(0.0)).alias("long_share"),
    )


def weekly_territory_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPIs of the weekly table over the ten-Monday schedule.

    The schedule's rows come from the one-pass form of the weekly load,
    which equals the table the incremental loads write.
    """
    return weekly_territory_kpis(schedule_rows(spark, source_dir))


def export_weekly_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw export against the weekly table of the ten-Monday schedule, trip by trip."""
    weekly = schedule_rows(spark, source_dir)
    export = read_table(spark, source_dir, "delivery_export")
    return audits.export_weekly_reconciliation(weekly, export)


def reload_late_weeks(spark: SparkSession, source_dir: str, table: str, location: str, run_dates,
                      country: str = DEFAULT_COUNTRY) -> list[dt.date]:
    """Reload the weeks whose dispatch messages landed on or after their run date.

    The late-arrival audit names the weeks (a handful of rows); each is
    replaced in full by the idempotent week load.  Returns the reloaded
    week start dates.
    """
    create_weekly_table(spark, table, location)
    t = warehouse_tables(spark, source_dir)
    late = audits.weekly_late_arrivals(t.dispatch_plans, t.trip_records, t.dim_city, t.city_strategy, run_dates)
    weeks = sorted(r["week_start_date"] for r in late.filter(F.col("rows_late") > 0).select("week_start_date").collect())
    for week_start in weeks:
        load_week(spark, source_dir, table, week_start + dt.timedelta(days=7), country)
    return weeks


def weekly_reload_late_weeks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the ten-Monday schedule, then reload its weeks with late messages; returns the table."""
    root = work_dir(spark, "weekly-reload")
    table = f"weekly_reload_{root.rsplit('-', 1)[-1]}"
    dates = audits.mondays(SCHEDULE_FIRST, SCHEDULE_LAST)
    weekly_incremental_load(spark, source_dir, table, f"{root}/table", dates)
    reload_late_weeks(spark, source_dir, table, f"{root}/table", dates)
    return spark.table(table).select(*WEEKLY_COLUMNS)


def weekly_restatement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far late messages and repeated records moved each week's first report.

    Both the reported and the settled rows come from one pass over the schedule's weeks.
    """
    return audits.weekly_restatement(schedule_rows(spark, source_dir, keep_datestr=True))
