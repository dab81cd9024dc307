"""Dashboard jobs: every KPI, trend and distribution of the processed deliveries.

``report_rows`` applies the dashboard's default date range to the
processed table; each job below aggregates those rows.  The whole refresh
persists the filtered rows once and writes every report table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.columns import monday_of, year_month
from tripwise.functions.quantiles import SKETCH_ACCURACY
from tripwise.operators import reports
from tripwise.operators.change_drivers import atd_change_drivers, slow_segments
from tripwise.operators.couriers import active_couriers, courier_days, store_courier_days
from tripwise.operators.features import time_of_day
from tripwise.plans.export_jobs import export_to_processed_job, interim_deliveries, measured_deliveries
from tripwise.session import work_dir
from tripwise.sources.sinks import sink_parquet

CATEGORIES = ["territory", "courier_flow", "geo_archetype", "merchant_surface"]
GRAINS = ["daily", "weekly", "monthly"]


def report_rows(spark: SparkSession, source_dir: str, start=None, end=None, processed: str | None = None) -> DataFrame:
    """Deliveries within a date range (default: first to last request date).

    They come from the written processed table if its path is given, else
    from the raw export.  The report jobs pass these choices on.
    """
    rows = measured_deliveries(spark, source_dir) if processed is None else spark.read.parquet(processed)
    return reports.date_range_filter(rows, start, end)


def date_bounds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.date_bounds(measured_deliveries(spark, source_dir))


def date_range_filter_job(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return report_rows(spark, source_dir, **selection).select("delivery_trip_uuid", "eater_request_timestamp_local", "ATD")


def kpi_summary_job(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return reports.kpi_summary(report_rows(spark, source_dir, **selection))


def atd_trend_weekly_job(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return reports.atd_trend_weekly(report_rows(spark, source_dir, **selection))


def atd_trend_daily_job(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return reports.atd_trend_daily(report_rows(spark, source_dir, **selection))


def atd_trend_monthly_job(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return reports.atd_trend_monthly(report_rows(spark, source_dir, **selection))


def atd_trend_by_category_job(spark: SparkSession, source_dir: str, category: str | None = None, grain: str = "weekly", **selection) -> DataFrame:
    """Mean ATD per period and value of the chosen category, by default of all four."""
    return reports.atd_trend_by_category(report_rows(spark, source_dir, **selection), category or CATEGORIES, grain)


def atd_range_filter_job(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return reports.atd_range_filter(report_rows(spark, source_dir, **selection)).select("delivery_trip_uuid", "ATD", "lo", "hi")


def atd_histogram_job(spark: SparkSession, source_dir: str, bins: int = 50, **selection) -> DataFrame:
    rows = report_rows(spark, source_dir, **selection)
    lo, hi = reports.atd_range_bounds(rows)
    if lo is None:
        return spark.createDataFrame([], "bin int, bin_low double, bin_high double, rows bigint")
    return reports.atd_histogram(reports.atd_range_filter(rows, lo, hi), lo, hi, bins)


def scatter_sample_job(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return reports.scatter_sample(report_rows(spark, source_dir, **selection))


def atd_trendline_job(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return reports.atd_trendline(report_rows(spark, source_dir, **selection))


def atd_by_hour_job(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return reports.atd_by_hour(report_rows(spark, source_dir, **selection))


def atd_by_weekday_job(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return reports.atd_by_weekday(report_rows(spark, source_dir, **selection))


def atd_by_time_of_day_job(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return reports.atd_by_time_of_day(report_rows(spark, source_dir, **selection))


def atd_by_peak_job(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return reports.atd_by_peak(report_rows(spark, source_dir, **selection))


def atd_by_weekend_job(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return reports.atd_by_weekend(report_rows(spark, source_dir, **selection))


def volume_by_period_job(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return reports.volume_by_period(report_rows(spark, source_dir, **selection), GRAINS)


def late_order_counts_job(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return reports.late_order_counts(report_rows(spark, source_dir, **selection), GRAINS)


def standardize_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.standardize(measured_deliveries(spark, source_dir),
                               ["pickup_distance", "dropoff_distance", "total_distance_km", "ATD"])


def atd_vs_weather(processed: DataFrame) -> DataFrame:
    """Orders, mean ATD and slow share per territory and offer month, beside the month's weather."""
    return processed.groupBy(
        "territory", year_month(F.col("restaurant_offered_timestamp_local")).alias("year_month")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.avg("ATD").alias("mean_atd"),
        F.avg(F.col("speed_below_threshold").cast("double")).alias("slow_share"),
        F.min("rain").alias("rain"),
        F.min("temp").alias("temp"),
    )


def atd_vs_weather_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return atd_vs_weather(measured_deliveries(spark, source_dir))


def approx_atd_quantiles(rows: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """p50, p90, p99 of ATD per territory and request week from mergeable sketches; n exact."""
    atd = F.when(~F.isnan(F.col("ATD")), F.col("ATD"))
    return (
        rows.filter(atd.isNotNull())
        .groupBy("territory", monday_of(F.col("eater_request_timestamp_local")).alias("week"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
             F.percentile_approx(atd, F.lit([0.5, 0.9, 0.99]), accuracy).alias("q"))
        .select("territory", "week", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def approx_atd_quantiles_job(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return approx_atd_quantiles(report_rows(spark, source_dir, **selection))


def approx_courier_counts(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and HyperLogLog++ distinct couriers per territory and request date."""
    return (
        rows.groupBy("territory", F.to_date(F.col("eater_request_timestamp_local")).alias("period"))
        .agg(F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("driver_uuid", rsd).alias("c"))
        .select("territory", "period", F.col("orders").cast("bigint"),
                F.least(F.col("c"), F.col("orders")).cast("bigint").alias("couriers_approx"))
    )


def approx_courier_counts_job(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return approx_courier_counts(report_rows(spark, source_dir, **selection))


def courier_activity(rows: DataFrame) -> DataFrame:
    """Trips, mean ATD, slow share and territories served per courier and request week."""
    return (
        rows.filter(F.col("driver_uuid").isNotNull())
        .groupBy("driver_uuid", monday_of(F.col("eater_request_timestamp_local")).alias("week"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("trips"),
            F.avg("ATD").alias("mean_atd"),
            F.avg(F.col("speed_below_threshold").cast("double")).alias("slow_share"),
            F.count_distinct("territory").cast("bigint").alias("territories"),
        )
    )


def courier_activity_job(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return courier_activity(report_rows(spark, source_dir, **selection))


def dashboard_refresh(processed: DataFrame, out_dir: str, start=None, end=None) -> dict[str, str]:
    """Filter once, persist, and write every report table; returns report name -> path."""
    rows = reports.date_range_filter(processed, start, end).persist()
    tables = {
        "kpi_summary": reports.kpi_summary(rows),
        "atd_trend_weekly": reports.atd_trend_weekly(rows),
        "atd_trend_daily": reports.atd_trend_daily(rows),
        "atd_trend_monthly": reports.atd_trend_monthly(rows),
        "atd_by_hour": reports.atd_by_hour(rows),
        "atd_by_weekday": reports.atd_by_weekday(rows),
        "atd_by_time_of_day": reports.atd_by_time_of_day(rows),
        "atd_by_peak": reports.atd_by_peak(rows),
        "atd_by_weekend": reports.atd_by_weekend(rows),
        "scatter_sample": reports.scatter_sample(rows),
        "atd_trendline": reports.atd_trendline(rows),
        "atd_by_weekday_hour": reports.atd_by_weekday_hour(rows),
        "atd_service_levels": reports.atd_service_levels(rows),
        "volume_by_period": reports.volume_by_period(rows, GRAINS),
        "late_order_counts": reports.late_order_counts(rows, GRAINS),
    }
    for c in CATEGORIES:
        tables[f"atd_trend_by_{c}"] = reports.atd_trend_by_category(rows, c, "weekly")
    lo, hi = reports.atd_range_bounds(rows)
    if lo is not None:
        tables["atd_histogram"] = reports.atd_histogram(reports.atd_range_filter(rows, lo, hi), lo, hi)
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out_dir}/{name}.parquet"
        sink_parquet(df, paths[name])
    rows.unpersist()
    return paths


def dashboard_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh every dashboard table; returns one row per table with its row count and path."""
    out = work_dir(spark, "dashboard")
    paths = dashboard_refresh(measured_deliveries(spark, source_dir), out)
    return spark.createDataFrame(
        [(name, spark.read.parquet(p).count(), p) for name, p in paths.items()],
        "report string, rows bigint, path string",
    )


def atd_by_weekday_hour_job(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return reports.atd_by_weekday_hour(report_rows(spark, source_dir, **selection))


def atd_service_levels_job(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    return reports.atd_service_levels(report_rows(spark, source_dir, **selection))


def dashboard_selection(processed: DataFrame, start, end, grain: str = "daily", category: str = "courier_flow", bins: int = 50) -> DataFrame:
    """All dashboard numbers for a date range, time grain and category: one row per panel, item and period."""
    rows = reports.date_range_filter(processed, start, end)
    panels = reports.selection_panels(rows, category, grain)
    lo, hi = reports.atd_range_bounds(rows)
    if lo is None:
        return panels
    histogram = reports.atd_histogram(reports.atd_range_filter(rows, lo, hi), lo, hi, bins)
    return panels.unionByName(histogram.select(
        F.lit("histogram").alias("panel"), F.col("bin").cast("string").alias("item"), F.lit(None).cast("date").alias("period"), F.col("rows").cast("double").alias("value")))


def dashboard_selection_job(spark: SparkSession, source_dir: str, start="2025-03-10", end="2025-04-07", processed: str | None = None, **choice) -> DataFrame:
    """The numbers for a user's choice, from the saved processed table at ``processed`` or one saved now."""
    rows = export_to_processed_job(spark, source_dir) if processed is None else spark.read.parquet(processed)
    return dashboard_selection(rows, start, end, **choice)


def rolling_active_couriers_job(spark: SparkSession, source_dir: str, summaries: str | None = None, **selection) -> DataFrame:
    """Orders and distinct couriers per territory over the last 1, 7 and 28 days of each date.

    The daily summaries go to the path given, or to one in the session's
    shared folder, and all spans are answered from them.
    """
    path = summaries or work_dir(spark, "courier-days")
    store_courier_days(report_rows(spark, source_dir, **selection), path)
    return active_couriers(courier_days(spark, path))


def atd_change_drivers_job(spark: SparkSession, source_dir: str, **selection) -> DataFrame:
    """Which categories moved each week's mean delivery time, by their share or by their pace."""
    return atd_change_drivers(report_rows(spark, source_dir, **selection), CATEGORIES)


def slow_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which combinations of place, courier, shop and time of day lose the most minutes."""
    return slow_segments(time_of_day(interim_deliveries(spark, source_dir)), [*CATEGORIES, "order_time_of_day"])
