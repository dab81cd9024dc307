"""Demand before each delivery, against reference SQL and a made-up hour."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same_rows
from tripwise.operators.demand import demand_forecast, demand_pressure
from tripwise.plans.demand_jobs import DEMAND_PRESSURE_SQL, demand_forecast_job, demand_pressure_job
from tripwise.plans.export_jobs import interim_deliveries


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert assert_same_rows(demand_pressure_job(spark, source), source, DEMAND_PRESSURE_SQL) > 0


def test_edges_ties_and_repeats(spark):
    """Made-up orders: a courier active twice, one exactly an hour before, one at the same instant, a repeated row."""
    def at(hour, minute, second=0):
        return dt.datetime(2025, 3, 1, hour, minute, second)

    rows = [
        ("a", "T", at(10, 30), "x"), ("b", "T", at(10, 59), "x"), ("c", "T", at(10, 59), "x"), ("c", "T", at(10, 59), "x"), ("d", "T", at(11, 30), "y"),
        ("e", "T", at(11, 30), None), ("f", "T", at(11, 30, 1), "z"), ("g", "t", at(11, 31), "z"), ("h", None, at(11, 31), "z"), ("i", "T", None, "z"),
    ]
    table = spark.createDataFrame(rows, "delivery_trip_uuid string, territory string, eater_request_timestamp_local timestamp_ntz, driver_uuid string")
    found = sorted((r[0], r[2], r[3]) for r in demand_pressure(table).collect())
    assert found == [("a", 0, 0), ("b", 1, 1), ("c", 1, 1), ("c", 1, 1), ("d", 4, 1), ("e", 4, 1), ("f", 5, 2), ("g", 0, 0), ("h", None, None), ("i", None, None)]


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    week, day = dt.date(2025, 4, 21), dt.timedelta(days=7)
    found = demand_forecast_job(spark, sf001, week).collect()
    before = {(r.territory, r.hour_start + day): r.orders for r in demand_forecast_job(spark, sf001, week - day).collect()}
    assert len(found) == 168 * len({r.territory for r in found}) and min(r.forecast for r in found) >= 0
    assert sum(r.orders for r in found) > 0
    error = sum((r.forecast - r.orders) ** 2 for r in found)
    assert error < sum((before.get((r.territory, r.hour_start), 0) - r.orders) ** 2 for r in found)
    earlier = interim_deliveries(spark, sf001).filter("eater_request_timestamp_local < '2025-04-21'")
    blind = {(r.territory, r.hour_start): r for r in demand_forecast(earlier, week).collect()}
    assert all(blind[r.territory, r.hour_start].orders == 0 for r in found)
    assert all(abs(blind[r.territory, r.hour_start].forecast - r.forecast) < 1e-9 for r in found)


def test_forecast_of_made_up_orders(spark):
    """One territory with two orders every Monday at ten for three weeks; another opens in the week itself."""
    at = lambda day, hour=10: dt.datetime(2025, 3, day, hour, 15)
    rows = [("T", at(day)) for day in (3, 10, 17) for _ in range(2)] + [("T", at(24)), ("new", at(24)), (None, at(3)), ("T", None)]
    table = spark.createDataFrame(rows, "territory string, eater_request_timestamp_local timestamp_ntz")
    found = {r.hour_start: (r.territory, r.orders, round(r.forecast, 9)) for r in demand_forecast(table, dt.date(2025, 3, 24)).collect()}
    assert len(found) == 168 and found.pop(dt.datetime(2025, 3, 24, 10)) == ("T", 1, 2.0)
    assert set(found.values()) == {("T", 0, 0.0)}
