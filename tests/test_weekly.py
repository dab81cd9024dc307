"""Weekly load jobs against their reference SQL, plus the load's idempotence laws."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same_rows
from tripwise.operators.audits import weekly_restatement
from tripwise.operators.weekly import WEEKLY_COLUMNS, weekly_delivery_metrics
from tripwise.plans import weekly_jobs, weekly_sql
from tripwise.sources.tables import warehouse_tables
from tripwise.streaming import jobs as streaming_jobs


@pytest.mark.parametrize(
    "job, sql",
    [
        (weekly_jobs.weekly_delivery_metrics_job, weekly_sql.WEEKLY_DELIVERY_METRICS_SQL),
        (weekly_jobs.weekly_late_arrivals_job, weekly_sql.WEEKLY_LATE_ARRIVALS_SQL),
        (weekly_jobs.weekly_join_gaps_job, weekly_sql.WEEKLY_JOIN_GAPS_SQL),
        (weekly_jobs.duplicate_final_plans_job, weekly_sql.DUPLICATE_FINAL_PLANS_SQL),
        (weekly_jobs.weekly_territory_kpis_job, weekly_sql.WEEKLY_TERRITORY_KPIS_SQL),
        (weekly_jobs.export_weekly_reconciliation_job, weekly_sql.EXPORT_WEEKLY_RECONCILIATION_SQL),
        (weekly_jobs.trip_record_conflicts_job, weekly_sql.TRIP_RECORD_CONFLICTS_SQL),
        (weekly_jobs.weekly_restatement_job, weekly_sql.WEEKLY_RESTATEMENT_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same_rows(job(spark, source), source, sql)


def test_flagship_row_counts(spark, sf0001, sf001):
    for source in (sf0001, sf001):
        t = warehouse_tables(spark, source)
        df = weekly_delivery_metrics(t.dispatch_plans, t.trip_records, t.dim_city, t.city_strategy, "2025-03-17")
        assert df.count() > 0
        assert df.select("week_year").distinct().collect()[0][0] == "2025-W11"


def test_incremental_load_is_the_schedule_and_idempotent(spark, sf001):
    loaded = weekly_jobs.weekly_incremental_load_job(spark, sf001)
    assert_same_rows(loaded, sf001, weekly_sql.WEEKLY_INCREMENTAL_LOAD_SQL)


def test_backfill_resumes_after_a_stop(spark, sf001, tmp_path):
    table, location, ledger = "backfill_resume_test", str(tmp_path / "table"), str(tmp_path / "ledger")
    stops = {dt.date(2025, 3, 10)}

    def stop_once(week):
        if week in stops:
            stops.discard(week)
            raise weekly_jobs.StopRequested(week)

    with pytest.raises(weekly_jobs.StopRequested):
        weekly_jobs.weekly_backfill(spark, sf001, table, location, ledger, after_week=stop_once)
    partial = spark.table(table).select("week_start_date").distinct().count()
    assert 0 < partial < 10
    result = weekly_jobs.weekly_backfill(spark, sf001, table, location, ledger)
    assert_same_rows(result, sf001, weekly_sql.WEEKLY_BACKFILL_SQL)
    ledger_weeks = spark.read.parquet(ledger).groupBy("week_start_date").count()
    assert ledger_weeks.filter("count > 1").count() == 0


def test_empty_week_clears_its_partition(spark, sf001, tmp_path):
    table, location = "empty_week_test", str(tmp_path / "t")
    weekly_jobs.weekly_incremental_load(spark, sf001, table, location, ["2025-03-17"])
    assert spark.table(table).count() > 0
    # A later run date far outside the data replaces only its own (empty) week.
    weekly_jobs.weekly_incremental_load(spark, sf001, table, location, ["2030-01-07"])
    assert spark.table(table).filter("week_start_date = DATE'2029-12-31'").count() == 0
    before = spark.table(table).count()
    weekly_jobs.weekly_incremental_load(spark, sf001, table, location, ["2025-03-17"])
    assert spark.table(table).count() == before


def test_streaming_weekly_matches_all_mondays(spark, sf001):
    df = streaming_jobs.streaming_weekly_metrics_job(spark, sf001)
    assert_same_rows(df, sf001, weekly_sql.STREAMING_WEEKLY_METRICS_SQL)


def test_reload_late_weeks_replaces_only_late_weeks(spark, sf001, tmp_path):
    table, location = "reload_late_test", str(tmp_path / "t")
    dates = weekly_jobs.audits.mondays(weekly_jobs.SCHEDULE_FIRST, weekly_jobs.SCHEDULE_LAST)
    weekly_jobs.weekly_incremental_load(spark, sf001, table, location, dates)
    reloaded = weekly_jobs.reload_late_weeks(spark, sf001, table, location, dates)
    late = weekly_jobs.weekly_late_arrivals_job(spark, sf001).filter("rows_late > 0").collect()
    assert sorted(r["week_start_date"] for r in late) == reloaded
    assert_same_rows(spark.table(table).select(*WEEKLY_COLUMNS), sf001, weekly_sql.WEEKLY_RELOAD_LATE_WEEKS_SQL)


def test_backfill_replaces_a_partly_written_week(spark, sf001, tmp_path):
    table, location, ledger = "backfill_partial_test", str(tmp_path / "table"), str(tmp_path / "ledger")

    def stop_after_first_chunk(week):
        raise weekly_jobs.StopRequested(week)

    with pytest.raises(weekly_jobs.StopRequested):
        weekly_jobs.weekly_backfill(spark, sf001, table, location, ledger, after_week=stop_after_first_chunk)
    # Simulate a chunk that stopped half-way: stray copies of rows land in a week not yet recorded.
    stray = weekly_jobs.weekly_delivery_metrics_job(spark, sf001, "2025-04-14")
    weekly_jobs.append_rows(spark, stray.unionByName(stray), table)
    result = weekly_jobs.weekly_backfill(spark, sf001, table, location, ledger)
    assert_same_rows(result, sf001, weekly_sql.WEEKLY_BACKFILL_SQL)


def test_append_mode_duplicates_a_rerun(spark, sf001, tmp_path):
    table, location = "append_mode_test", str(tmp_path / "t")
    once = weekly_jobs.weekly_incremental_load(spark, sf001, table, location, ["2025-03-17"], mode="append").count()
    twice = weekly_jobs.weekly_incremental_load(spark, sf001, table, location, ["2025-03-17"], mode="append").count()
    assert twice == 2 * once
    with pytest.raises(ValueError):
        weekly_jobs.weekly_incremental_load(spark, sf001, table, location, ["2025-03-17"], mode="merge")


def test_restated_figures(spark):
    """Made-up rows of one week: a trip reported twice, one landed late, one recorded again with a later end."""
    week, end = dt.date(2025, 3, 3), lambda minute: dt.datetime(2025, 3, 4, 12, minute)
    rows = [
        (week, "T", "a", end(20), 20.0, "2025-03-04"), (week, "T", "a", end(20), 20.0, "2025-03-09"),
        (week, "T", "b", end(50), 50.0, "2025-03-10"),
        (week, "T", "c", end(30), 30.0, "2025-03-05"), (week, "T", "c", end(40), 40.0, "bad"),
        (week, None, "d", None, None, "2025-03-12"),
    ]
    ddl = "week_start_date date, territory string, delivery_trip_uuid string, order_final_state_timestamp_local timestamp_ntz, atd double, datestr string"
    found = {r.territory: tuple(r)[2:] for r in weekly_restatement(spark.createDataFrame(rows, ddl)).collect()}
    assert found == {"T": (3, 3, 1, 1, 70 / 3, 110 / 3), None: (0, 1, 1, 0, None, None)}
