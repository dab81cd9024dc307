"""Jobs between warehouse tables: landed messages only, runs that continue, and weeks computed once."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same_rows
from tripwise.operators.weekly import WEEKLY_DDL, completed_dispatches, dispatch_trip_join
from tripwise.plans import warehouse_jobs, warehouse_sql
from tripwise.sources.dispatch_store import STORE_DDL, create_dispatch_store, store_landed_days, stored_days
from tripwise.sources.readers import scan_table


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_scheduled_loads_match_reference_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert assert_same_rows(warehouse_jobs.scheduled_weekly_loads_job(spark, source), source, warehouse_sql.SCHEDULED_WEEKLY_LOADS_SQL) > 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_processed_table_matches_reference_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert assert_same_rows(warehouse_jobs.warehouse_to_processed_job(spark, source), source, warehouse_sql.WAREHOUSE_TO_PROCESSED_SQL) > 0


def test_runs_continue_from_the_files_of_a_lost_catalog(spark, sf0001, tmp_path):
    def run(*days):
        warehouse_jobs.register_sources(spark, "replayed", sf0001)
        for day in days:
            warehouse_jobs.scheduled_weekly_load(spark, day, "replayed", "replayed.weekly", f"{tmp_path}/weekly")
        return sorted(map(str, scan_table(spark, "replayed.weekly").collect()))

    whole = run("2025-03-10", "2025-03-17", "2025-03-24")
    spark.sql("DROP TABLE replayed.weekly")  # the files stay
    spark.sql("DROP TABLE replayed.weekly_dispatches")
    assert run("2025-03-17") == whole
    spark.sql("DROP DATABASE replayed CASCADE")


def test_only_changed_weeks_are_computed_again(spark, tmp_path):
    """Made-up weekly rows; the last one lacks a courier."""
    def week(day, minutes, flow="SUV", courier="d"):
        at = dt.datetime(2025, 3, day, 18)
        return (at.date(), "w", "T", "MX", "w", courier, f"{day}", flow, at, at + dt.timedelta(minutes=minutes), at, "g", "POS", 1.0, 2.0, float(minutes))

    rain = spark.createDataFrame([("T", "2025-03", 5.0)], "territory string, year_month string, rain double")
    temp = rain.withColumnRenamed("rain", "temp")

    def refresh(*rows):
        changed = warehouse_jobs.refresh_processed(spark, spark.createDataFrame(rows, WEEKLY_DDL), rain, temp, str(tmp_path))
        found = warehouse_jobs.read_processed(spark, str(tmp_path)).select("delivery_trip_uuid", "ATD", "courier_flow_encoded", "rain")
        return [d.day for d in changed], sorted(map(tuple, found.collect()))

    assert refresh(week(3, 10), week(10, 20), week(17, 5, courier=None)) == ([3, 10], [("10", 20.0, 0, 5.0), ("3", 10.0, 0, 5.0)])
    assert refresh(week(10, 20), week(3, 10))[0] == []
    assert refresh(week(3, 10), week(10, 30)) == ([10], [("10", 30.0, 0, 5.0), ("3", 10.0, 0, 5.0)])
    assert refresh(week(3, 10), week(10, 30), week(17, 5, "Fleet")) == ([3, 10, 17], [("10", 30.0, 1, 5.0), ("17", 5.0, 0, 5.0), ("3", 10.0, 1, 5.0)])
    assert refresh(week(3, 10)) == ([3], [("3", 10.0, 0, 5.0)])


def test_landing_dates(spark):
    rows = spark.createDataFrame([("2025-03-09",), ("2025-03-10",), ("2025-3-1",), ("2025-02-30",), (None,), ("2025-03-09\n",)], "datestr string")
    assert [r[0] for r in rows.filter(warehouse_jobs.landed_before(dt.date(2025, 3, 10))).collect()] == ["2025-03-09"]


def test_stored_dispatches_are_not_shuffled_again(spark, tmp_path):
    """Made-up messages of three days; one is canceled, one repeated."""
    def message(job, day, status="completed"):
        return (job, 1, 1000.0, 2000.0, status, True, day)

    plans = spark.createDataFrame([message("a", "2025-03-01"), message("b", "2025-03-02"), message("b", "2025-03-02"),
                                   message("c", "2025-03-02", "canceled"), message("a", "2025-03-03")], STORE_DDL)
    create_dispatch_store(spark, "dispatch_store_test", f"{tmp_path}/store")
    for before in ("2025-03-02", "2025-03-03", "2025-03-03", "2025-03-04"):
        store_landed_days(spark, plans, "dispatch_store_test", plans["datestr"] < before)
    store = scan_table(spark, "dispatch_store_test")
    assert stored_days(spark, "dispatch_store_test") == ["2025-03-01", "2025-03-02", "2025-03-03"]
    assert sorted((r.jobuuid, r.datestr[-1]) for r in store.collect()) == [("a", "1"), ("a", "3"), ("b", "2"), ("b", "2")]
    trips = spark.createDataFrame([("a",), ("b",), ("z",)], "delivery_trip_uuid string")
    joined = dispatch_trip_join(completed_dispatches(store), trips.hint("merge"))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "hashpartitioning(delivery_trip_uuid" in plan
    assert joined.count() == 4
    spark.sql("DROP TABLE dispatch_store_test")
