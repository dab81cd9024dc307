"""Reference SQL (DuckDB) of the dispatch quality jobs."""

from tripwise.plans.export_sql import CLEAN_DELIVERIES_SQL

_MINUTES = "epoch_us(order_final_state_timestamp_local - eater_request_timestamp_local) / 6e7"

ESTIMATE_ACCURACY_SQL = f"""
WITH errors AS (
    SELECT CAST(date_trunc('week', restaurant_offered_timestamp_utc) AS DATE) AS week_start_date, territory,
           {_MINUTES} - estimated_delivery_time AS error
    FROM dispatch_plans JOIN trip_records ON jobuuid = delivery_trip_uuid
    JOIN dim_city ON cityid = dim_city.city_id AND country_name = 'MX'
    LEFT JOIN city_strategy ON city_strategy.city_id = dim_city.city_id
    WHERE isfinalplan AND delivery_status = 'completed' AND restaurant_offered_timestamp_utc IS NOT NULL
)
SELECT week_start_date, territory, count(*) AS orders, avg(error) AS mean_error, median(error) AS median_error,
       avg(abs(error)) AS mean_abs_error, avg(CASE WHEN error > 0 THEN 1.0 ELSE 0.0 END) AS late_share
FROM errors WHERE error IS NOT NULL GROUP BY ALL
"""

DISPATCH_ATTEMPTS_SQL = f"""
WITH jobs AS (
    SELECT jobuuid, count(*) AS attempts, count(*) FILTER (isfinalplan AND delivery_status = 'completed') > 0 AS completed,
           avg(pickupdistance / 1000) FILTER (isfinalplan AND delivery_status = 'completed') AS km
    FROM (SELECT DISTINCT * FROM dispatch_plans) GROUP BY jobuuid
), times AS (
    SELECT delivery_trip_uuid, avg({_MINUTES}) AS atd FROM (SELECT DISTINCT * FROM trip_records) GROUP BY delivery_trip_uuid
)
SELECT attempts, count(*) AS jobs, avg(CASE WHEN completed THEN 1.0 ELSE 0.0 END) AS completed_share,
       avg(km) AS mean_pickup_km, median(atd) FILTER (completed) AS median_atd
FROM jobs LEFT JOIN times ON jobuuid = delivery_trip_uuid GROUP BY attempts
"""

ATD_OUTLIER_DIAGNOSIS_SQL = f"""
WITH clean AS ({CLEAN_DELIVERIES_SQL}),
fences AS (SELECT quantile_cont(ATD, 0.25) AS q1, quantile_cont(ATD, 0.75) AS q3 FROM delivery_export WHERE NOT isnan(ATD))
SELECT delivery_trip_uuid, ATD,
       coalesce(restaurant_offered_timestamp_local < eater_request_timestamp_local, false)
           OR coalesce(order_final_state_timestamp_local < restaurant_offered_timestamp_local, false) AS clock_fault,
       delivery_trip_uuid IN (SELECT jobuuid FROM dispatch_plans WHERE jobuuid IS NOT NULL)
           AND delivery_trip_uuid NOT IN (SELECT jobuuid FROM dispatch_plans WHERE jobuuid IS NOT NULL AND isfinalplan AND delivery_status = 'completed') AS never_completed,
       EXISTS (SELECT 1 FROM trip_records t WHERE t.delivery_trip_uuid = clean.delivery_trip_uuid
               AND abs(epoch_us(t.order_final_state_timestamp_local - t.eater_request_timestamp_local) / 6e7 - clean.ATD) > 0.01) AS record_differs
FROM clean, fences WHERE ATD < q1 - 1.5 * (q3 - q1) OR ATD > q3 + 1.5 * (q3 - q1)
"""

COURIER_WORKLOAD_SQL = """
WITH orders AS (
    SELECT driver_uuid, min(restaurant_offered_timestamp_utc) - INTERVAL 6 HOUR AS s, max(order_final_state_timestamp_local) AS e
    FROM trip_records
    WHERE driver_uuid IS NOT NULL AND restaurant_offered_timestamp_utc IS NOT NULL AND order_final_state_timestamp_local IS NOT NULL
    GROUP BY driver_uuid, delivery_trip_uuid HAVING s < e
), moments AS (
    SELECT driver_uuid, t, sum(d) AS d FROM (SELECT driver_uuid, s AS t, 1 AS d FROM orders UNION ALL SELECT driver_uuid, e, -1 FROM orders) GROUP BY ALL
), spans AS (
    SELECT driver_uuid, sum(d) OVER w AS open, epoch_us(lead(t) OVER w - t) AS us FROM moments WINDOW w AS (PARTITION BY driver_uuid ORDER BY t)
)
SELECT driver_uuid, orders, order_minutes, busy_minutes, max_open
FROM (SELECT driver_uuid, count(*) AS orders, sum(epoch_us(e - s)) / 6e7 AS order_minutes FROM orders GROUP BY ALL)
JOIN (SELECT driver_uuid, sum(us) FILTER (open > 0) / 6e7 AS busy_minutes, CAST(max(open) AS BIGINT) AS max_open FROM spans GROUP BY ALL) USING (driver_uuid)
"""
