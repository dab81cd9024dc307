"""Drift of model features between two made-up months."""

from __future__ import annotations

import datetime as dt

from tripwise.operators.drift import feature_drift


def test_distances_and_shares_of_nulls(spark):
    march, april = dt.datetime(2025, 3, 5), dt.datetime(2025, 4, 5)
    rows = [(march, 1.0, 0), (march, 2.0, 0), (march, 3.0, 1), (march, 4.0, 1), (april, 3.0, 1), (april, 4.0, 1), (april, None, 1), (april, 9.0, 2), (dt.datetime(2025, 5, 1), 99.0, 7)]
    table = spark.createDataFrame(rows, "restaurant_offered_timestamp_local timestamp_ntz, km double, flow_encoded int")
    drift = lambda df, *months: {r[0]: tuple(r)[1:] for r in feature_drift(df, ["km", "flow_encoded"], *months).collect()}
    assert drift(table) == {"km": (0.0, 0.25, 0.5), "flow_encoded": (0.0, 0.0, 0.5)}
    assert drift(table, 4, 3) == {"km": (0.25, 0.0, 0.5), "flow_encoded": (0.0, 0.0, 0.5)}
    assert drift(table.filter("km < 3")) == {"km": (0.0, None, None), "flow_encoded": (0.0, None, None)}
    assert drift(table.limit(0)) == {"km": (None, None, None), "flow_encoded": (None, None, None)}
