"""Reference SQL (DuckDB) of the jobs between warehouse tables."""

from tripwise.plans.export_sql import CLEAN_CTES, FEATURE_CTES
from tripwise.plans.weekly_sql import WEEKLY_SCHEDULE_SQL

# Messages that landed before the run date of their trip's week.
SCHEDULED_WEEKLY_LOADS_SQL = WEEKLY_SCHEDULE_SQL + r"""
    AND regexp_full_match(datestr, '\d{4}-\d{2}-\d{2}') AND CAST(try_strptime(datestr, '%Y-%m-%d') AS DATE) < week_start_date + 7
"""

# The features of the export's processed table, over complete weekly rows.
WAREHOUSE_TO_PROCESSED_SQL = f"""
WITH weekly AS ({WEEKLY_SCHEDULE_SQL}),
interim AS (
    SELECT NULL AS region, * EXCLUDE (atd, pickup_distance_km, dropoff_distance_km, restaurant_offered_timestamp_utc),
           pickup_distance_km AS pickup_distance, dropoff_distance_km AS dropoff_distance, atd AS "ATD",
           timezone('America/Mexico_City', timezone('UTC', restaurant_offered_timestamp_utc)) AS restaurant_offered_timestamp_local
    FROM weekly WHERE NOT ({" OR ".join(f"{c} IS NULL" for c in [
        "territory", "country_name", "workflow_uuid", "driver_uuid", "delivery_trip_uuid", "courier_flow", "restaurant_offered_timestamp_utc",
        "order_final_state_timestamp_local", "eater_request_timestamp_local", "geo_archetype", "merchant_surface",
        "pickup_distance_km", "dropoff_distance_km", "atd"])})
){FEATURE_CTES.removeprefix(CLEAN_CTES)}
SELECT * EXCLUDE (region) FROM processed
"""
