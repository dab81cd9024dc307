"""Dispatch quality jobs against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same_rows
from tripwise.operators.cleaning import EXPORT_SCHEMA
from tripwise.operators.dispatch import atd_outlier_diagnosis, courier_workload
from tripwise.plans import dispatch_jobs, dispatch_sql


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("name", ["estimate_accuracy", "dispatch_attempts", "atd_outlier_diagnosis", "courier_workload"])
def test_matches_reference_sql(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    assert assert_same_rows(getattr(dispatch_jobs, f"{name}_job")(spark, source), source, getattr(dispatch_sql, f"{name.upper()}_SQL")) > 0


def test_workload_over_midnight_and_touching_orders(spark):
    """Made-up orders: a is open for two days, b lies within it, c starts as a ends."""
    def at(day, hour):
        return dt.datetime(2025, 3, day, hour)

    rows = [("x", "a", at(1, 18), at(3, 12)), ("x", "b", at(2, 18), at(2, 13)), ("x", "c", at(3, 18), at(3, 14)), ("x", "d", None, at(3, 14))]
    schema = "driver_uuid string, delivery_trip_uuid string, restaurant_offered_timestamp_utc timestamp_ntz, order_final_state_timestamp_local timestamp_ntz"
    assert [tuple(r) for r in courier_workload(spark.createDataFrame(rows, schema)).collect()] == [("x", 3, 3060.0, 3000.0, 2)]


def test_outliers_are_told_by_the_whole_export(spark):
    """Made-up export: ten long deliveries without a courier are dropped, but still raise the upper quartile."""
    def row(k, minutes, courier="d"):
        return (f"{k}", "R", "T", "MX", "w", courier, "SUV", "g", "POS", "2025-03-01 18:00:00", "2025-03-01 12:30:00", "2025-03-01 12:00:00", "1", "2", float(minutes))

    rows = [row(k, 10 + k) for k in range(10)] + [row(100 + k, 100, "\\N") for k in range(10)] + [row(200, 90), row(201, 400)]
    trips = spark.createDataFrame([], "delivery_trip_uuid string, order_final_state_timestamp_local timestamp_ntz, eater_request_timestamp_local timestamp_ntz")
    plans = spark.createDataFrame([("201", False, "canceled")], "jobuuid string, isfinalplan boolean, delivery_status string")
    found = atd_outlier_diagnosis(spark.createDataFrame(rows, EXPORT_SCHEMA), trips, plans).collect()
    assert [tuple(r) for r in found] == [("201", 400.0, False, True, False)]
