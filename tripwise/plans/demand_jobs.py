"""Jobs on demand over a folder of delivery tables, with the reference SQL of the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripwise.operators.demand import demand_forecast, demand_pressure
from tripwise.plans.export_jobs import interim_deliveries
from tripwise.plans.export_sql import CLEAN_CTES

DEMAND_PRESSURE_SQL = f"""
WITH {CLEAN_CTES},
moments AS (SELECT DISTINCT territory, eater_request_timestamp_local AS t FROM interim),
pressure AS (
    SELECT m.territory, m.t, count(o."ATD") AS orders, count(DISTINCT o.driver_uuid) AS couriers
    FROM moments m LEFT JOIN interim o ON o.territory = m.territory
        AND o.eater_request_timestamp_local >= m.t - INTERVAL 60 MINUTE AND o.eater_request_timestamp_local < m.t
    WHERE m.territory IS NOT NULL AND m.t IS NOT NULL GROUP BY ALL
)
SELECT delivery_trip_uuid, eater_request_timestamp_local, orders AS number_of_orders, couriers AS number_of_couriers
FROM interim i LEFT JOIN pressure p ON p.territory = i.territory AND p.t = i.eater_request_timestamp_local
"""


def demand_pressure_job(spark: SparkSession, source_dir: str, minutes: int = 60) -> DataFrame:
    """Orders and couriers of the territory in the hour before each cleaned delivery."""
    return demand_pressure(interim_deliveries(spark, source_dir), minutes)


def demand_forecast_job(spark: SparkSession, source_dir: str, week: dt.date = dt.date(2025, 4, 21)) -> DataFrame:
    """Orders to expect per territory and hour in the week that begins on the given Monday."""
    return demand_forecast(interim_deliveries(spark, source_dir), week)
