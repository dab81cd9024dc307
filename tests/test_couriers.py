"""Distinct couriers over spans of days, and what moved a week's mean delivery time."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from tripwise.operators.change_drivers import atd_change_drivers, slow_segments
from tripwise.operators.couriers import active_couriers, courier_days, store_courier_days
from tripwise.plans import dashboard_jobs

COLUMNS = "territory string, eater_request_timestamp_local timestamp_ntz, driver_uuid string"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_spans_are_near_exact_counts(spark, request, folder):
    source = request.getfixturevalue(folder)
    seen = defaultdict(list)
    rows = dashboard_jobs.report_rows(spark, source).select("territory", "eater_request_timestamp_local", "driver_uuid").collect()
    for territory, at, courier in rows:
        seen[territory, at.date()].append(courier)
    days = sorted({day for _, day in seen})
    exact = {}
    for territory in {t for t, _ in seen}:
        for span in (1, 7, 28):
            for k in range((days[-1] - days[0]).days + 1):
                end = days[0] + dt.timedelta(k)
                within = [c for back in range(span) for c in seen.get((territory, end - dt.timedelta(back)), [])]
                if within:
                    exact[territory, end, span] = (len(within), len(set(within) - {None}))
    found = {(r[0], r[1], r[2]): (r[3], r[4]) for r in dashboard_jobs.rolling_active_couriers_job(spark, source).collect()}
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in exact.items()}
    assert all(couriers <= orders for orders, couriers in found.values())
    assert sum(abs(found[k][1] - exact[k][1]) <= 0.05 * exact[k][1] for k in exact) >= 0.95 * len(exact)


def test_renewed_days_equal_a_fresh_start(spark, tmp_path):
    """Made-up orders: one day changes, another loses all its deliveries."""
    at = lambda day: dt.datetime(2025, 3, day, 12)
    before = [("T", at(1), "x"), ("T", at(2), "x"), ("T", at(2), "y"), (None, at(4), "z"), ("T", at(5), None)]
    after = [("T", at(1), "x"), ("T", at(2), "w"), ("U", at(2), "x"), ("T", at(5), None), ("T", None, "x")]
    renewed, fresh = str(tmp_path / "renewed"), str(tmp_path / "fresh")
    store_courier_days(spark.createDataFrame(before, COLUMNS), renewed)
    for day in (2, 4):
        store_courier_days(spark.createDataFrame(after, COLUMNS), renewed, dt.date(2025, 3, day))
    store_courier_days(spark.createDataFrame(after, COLUMNS), fresh)
    answers = [sorted(map(tuple, active_couriers(courier_days(spark, path), (1, 3)).collect())) for path in (renewed, fresh)]
    assert answers[0] == answers[1]
    assert ("T", dt.date(2025, 3, 3), 3, 2, 2) in answers[0] and ("T", dt.date(2025, 3, 5), 1, 1, 0) in answers[0]


def test_mix_and_pace_of_a_made_up_week(spark):
    """Half the orders move from a fast flow to a slow one; weeks without a neighbour or an ATD are left out."""
    rows = [(dt.datetime(2025, 3, 3), "fast", 10.0)] * 4 + [(dt.datetime(2025, 3, 10), "fast", 10.0)] * 2 + [(dt.datetime(2025, 3, 10), None, 30.0)] * 2
    rows += [(dt.datetime(2025, 3, 24), "fast", 10.0), (dt.datetime(2025, 3, 17), "fast", None)]
    table = spark.createDataFrame(rows, "eater_request_timestamp_local timestamp_ntz, flow string, ATD double")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in atd_change_drivers(table, ["flow"]).collect()}
    week = dt.date(2025, 3, 10)
    assert found == {(week, "flow", "fast"): (2, 2.5, 0.0), (week, "flow", None): (2, 7.5, 0.0)}


def test_segments_of_made_up_deliveries(spark):
    """A repeated delivery counts once, one without minutes not at all, and an unknown place only where places aren't chosen."""
    rows = [("1", "A", "x", 10.0), ("1", "A", "x", 10.0), ("2", "A", "y", 20.0), ("3", None, "y", 20.0), ("4", "B", "x", 10.0), ("5", "B", "x", 0.0)]
    table = spark.createDataFrame(rows, "id string, place string, flow string, ATD double")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in slow_segments(table, ["place", "flow"]).collect()}
    assert found == {
        ("A", None): (2, 15.0, 0.0), ("B", None): (1, 10.0, -5.0), (None, "x"): (2, 10.0, -10.0), (None, "y"): (2, 20.0, 10.0),
        ("A", "x"): (1, 10.0, -5.0), ("A", "y"): (1, 20.0, 5.0), ("B", "x"): (1, 10.0, -5.0),
    }
    assert slow_segments(table.limit(0), ["place", "flow"]).count() == 0
