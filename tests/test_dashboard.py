"""Dashboard and training-preparation jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tripwise.plans import dashboard_jobs, dashboard_sql, model_jobs
from tripwise.plans.export_jobs import measured_deliveries

CASES = [
    (dashboard_jobs.date_bounds_job, dashboard_sql.DATE_BOUNDS_SQL),
    (dashboard_jobs.date_range_filter_job, dashboard_sql.DATE_RANGE_FILTER_SQL),
    (dashboard_jobs.kpi_summary_job, dashboard_sql.KPI_SUMMARY_SQL),
    (dashboard_jobs.atd_trend_weekly_job, dashboard_sql.ATD_TREND_WEEKLY_SQL),
    (dashboard_jobs.atd_trend_daily_job, dashboard_sql.ATD_TREND_DAILY_SQL),
    (dashboard_jobs.atd_trend_monthly_job, dashboard_sql.ATD_TREND_MONTHLY_SQL),
    (dashboard_jobs.atd_trend_by_category_job, dashboard_sql.ATD_TREND_BY_CATEGORY_SQL),
    (dashboard_jobs.atd_range_filter_job, dashboard_sql.ATD_RANGE_FILTER_SQL),
    (dashboard_jobs.atd_histogram_job, dashboard_sql.ATD_HISTOGRAM_SQL),
    (dashboard_jobs.atd_by_hour_job, dashboard_sql.ATD_BY_HOUR_SQL),
    (dashboard_jobs.atd_by_peak_job, dashboard_sql.ATD_BY_PEAK_SQL),
    (dashboard_jobs.atd_by_weekend_job, dashboard_sql.ATD_BY_WEEKEND_SQL),
    (dashboard_jobs.atd_by_weekday_job, dashboard_sql.ATD_BY_WEEKDAY_SQL),
    (dashboard_jobs.atd_by_time_of_day_job, dashboard_sql.ATD_BY_TIME_OF_DAY_SQL),
    (dashboard_jobs.volume_by_period_job, dashboard_sql.VOLUME_BY_PERIOD_SQL),
    (dashboard_jobs.late_order_counts_job, dashboard_sql.LATE_ORDER_COUNTS_SQL),
    (dashboard_jobs.standardize_job, dashboard_sql.STANDARDIZE_SQL),
    (dashboard_jobs.atd_vs_weather_job, dashboard_sql.ATD_VS_WEATHER_SQL),
    (dashboard_jobs.courier_activity_job, dashboard_sql.COURIER_ACTIVITY_SQL),
    (dashboard_jobs.atd_by_weekday_hour_job, dashboard_sql.ATD_BY_WEEKDAY_HOUR_SQL),
    (dashboard_jobs.atd_service_levels_job, dashboard_sql.ATD_SERVICE_LEVELS_SQL),
    (dashboard_jobs.dashboard_selection_job, dashboard_sql.DASHBOARD_SELECTION_SQL),
    (dashboard_jobs.atd_change_drivers_job, dashboard_sql.ATD_CHANGE_DRIVERS_SQL),
    (dashboard_jobs.slow_segments_job, dashboard_sql.SLOW_SEGMENTS_SQL),
    (model_jobs.feature_drift_job, dashboard_sql.FEATURE_DRIFT_SQL),
    (model_jobs.winsorize_bounds_job, dashboard_sql.WINSORIZE_BOUNDS_SQL),
    (model_jobs.prepare_training_rows_job, dashboard_sql.PREPARE_TRAINING_ROWS_SQL),
    (model_jobs.model_frame_job, dashboard_sql.MODEL_FRAME_SQL),
    (model_jobs.temporal_split_job, dashboard_sql.TEMPORAL_SPLIT_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same_rows(job(spark, source), source, sql)


def test_selection_of_no_deliveries_and_of_other_choices(spark, sf001):
    rows = measured_deliveries(spark, sf001)
    nothing = {(r["panel"], r["item"]): r["value"] for r in dashboard_jobs.dashboard_selection(rows, "2030-01-01", "2030-01-02").collect()}
    assert len(nothing) == 20 and nothing["kpi", "total_orders"] == 0 and nothing["weekday", "3"] is None
    chosen = dashboard_jobs.dashboard_selection(rows, "2025-03-10", "2025-04-07", grain="weekly", category="territory")
    report = dashboard_jobs.reports.date_range_filter(rows, "2025-03-10", "2025-04-07")
    trend = {(r["category_value"], r["period"]): r["mean_atd"] for r in dashboard_jobs.reports.atd_trend_by_category(report, "territory").collect()}
    assert {(r["item"], r["period"]): r["value"] for r in chosen.filter("panel = 'category_trend'").collect()} == pytest.approx(trend)
