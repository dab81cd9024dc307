"""Reference SQL (DuckDB dialect) for the weekly-load jobs.

Each constant states in plain SQL what the matching job returns, over the
source tables registered as views under their own names.  The tests run
both and compare the results.
"""

# Completed final plans with distances in km, and cities with their strategy rows.
_WEEKLY_INPUTS = """
jobs AS (
    SELECT jobuuid, cityid, datestr,
           pickupdistance / 1e3 AS pickup_distance_km,
           traveldistance / 1e3 AS dropoff_distance_km
    FROM dispatch_plans
    WHERE isfinalplan AND delivery_status = 'completed'
),
city_info AS (
    SELECT c.city_id, c.country_name, s.territory
    FROM dim_city c LEFT JOIN city_strategy s ON c.city_id = s.city_id
),
joined AS (
    SELECT t.*, j.cityid, j.datestr, j.pickup_distance_km, j.dropoff_distance_km, ci.territory, ci.country_name,
           CAST(t.restaurant_offered_timestamp_utc AS DATE) AS offered_date
    FROM jobs j
    JOIN trip_records t ON j.jobuuid = t.delivery_trip_uuid
    JOIN city_info ci ON j.cityid = ci.city_id
    WHERE ci.country_name = 'MX'
)
"""

_WEEKLY_COLUMNS = """
    territory, country_name, workflow_uuid, driver_uuid, delivery_trip_uuid, courier_flow,
    restaurant_offered_timestamp_utc, order_final_state_timestamp_local, eater_request_timestamp_local,
    geo_archetype, merchant_surface, pickup_distance_km, dropoff_distance_km,
    date_diff('microsecond', eater_request_timestamp_local, order_final_state_timestamp_local) / 6e7 AS atd
"""

# The weekly table of run date 2025-03-17.
WEEKLY_DELIVERY_METRICS_SQL = f"""
WITH {_WEEKLY_INPUTS}
SELECT DATE '2025-03-10' AS week_start_date, strftime(DATE '2025-03-10', '%G-W%V') AS week_year, {_WEEKLY_COLUMNS}
FROM joined
WHERE offered_date >= DATE '2025-03-10' AND offered_date < DATE '2025-03-17'
"""

# Rows labelled by the Monday of their UTC offered date (no run-date window).
_BY_MONDAY = f"""
WITH {_WEEKLY_INPUTS},
labelled AS (
    SELECT CAST(date_trunc('week', offered_date) AS DATE) AS week_start_date, *
    FROM joined WHERE offered_date IS NOT NULL
)
"""

# Every Monday run date of the streaming job: all selected rows, each in its offer week.
STREAMING_WEEKLY_METRICS_SQL = f"""
{_BY_MONDAY}
SELECT week_start_date, strftime(week_start_date, '%G-W%V') AS week_year, {_WEEKLY_COLUMNS}
FROM labelled
"""

# The union of the weekly tables of the Mondays 2025-03-03 to 2025-05-05.
WEEKLY_SCHEDULE_SQL = f"""
{_BY_MONDAY}
SELECT week_start_date, strftime(week_start_date, '%G-W%V') AS week_year, {_WEEKLY_COLUMNS}
FROM labelled
WHERE week_start_date + 7 BETWEEN DATE '2025-03-03' AND DATE '2025-05-05'
"""

WEEKLY_INCREMENTAL_LOAD_SQL = WEEKLY_SCHEDULE_SQL
WEEKLY_RELOAD_LATE_WEEKS_SQL = WEEKLY_SCHEDULE_SQL
WEEKLY_BACKFILL_SQL = WEEKLY_SCHEDULE_SQL

WEEKLY_LATE_ARRIVALS_SQL = f"""
{_BY_MONDAY}
SELECT week_start_date,
       CAST(count(*) AS BIGINT) AS rows_total,
       CAST(count(*) FILTER (WHERE try_strptime(datestr, '%Y-%m-%d') IS NULL
                              OR CAST(try_strptime(datestr, '%Y-%m-%d') AS DATE) >= week_start_date + 7) AS BIGINT)
           AS rows_late
FROM labelled
WHERE week_start_date + 7 BETWEEN DATE '2025-03-03' AND DATE '2025-05-05'
GROUP BY week_start_date
"""

WEEKLY_JOIN_GAPS_SQL = """
WITH plans AS (
    SELECT jobuuid, cityid FROM dispatch_plans WHERE isfinalplan AND delivery_status = 'completed'
),
flags AS (
    SELECT p.jobuuid,
           NOT EXISTS (SELECT 1 FROM trip_records t WHERE t.delivery_trip_uuid = p.jobuuid) AS no_trip,
           p.cityid IS NULL OR NOT EXISTS (SELECT 1 FROM dim_city c WHERE c.city_id = p.cityid) AS no_city,
           EXISTS (SELECT 1 FROM dim_city c WHERE c.city_id = p.cityid)
               AND NOT EXISTS (SELECT 1 FROM city_strategy s WHERE s.city_id = p.cityid) AS no_territory
    FROM plans p
),
gaps AS (
    SELECT 'no_trip' AS gap, jobuuid FROM flags WHERE no_trip
    UNION ALL SELECT 'no_city', jobuuid FROM flags WHERE no_city
    UNION ALL SELECT 'no_territory', jobuuid FROM flags WHERE no_territory
)
SELECT gap, CAST(count(*) AS BIGINT) AS gap_rows, CAST(count(DISTINCT jobuuid) AS BIGINT) AS gap_jobs
FROM gaps GROUP BY gap
"""

DUPLICATE_FINAL_PLANS_SQL = """
WITH plans AS (
    SELECT * FROM dispatch_plans WHERE isfinalplan AND delivery_status = 'completed'
)
SELECT jobuuid, CAST(count(*) AS BIGINT) AS plan_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM plans q WHERE q.jobuuid = p.jobuuid)) AS BIGINT)
           AS distinct_plans,
       CAST(min(cityid) AS BIGINT) AS cityid
FROM plans p
GROUP BY jobuuid
HAVING count(*) >= 2
"""

WEEKLY_TERRITORY_KPIS_SQL = f"""
WITH weekly AS ({WEEKLY_SCHEDULE_SQL})
SELECT week_start_date, territory,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT driver_uuid) AS BIGINT) AS couriers,
       avg(atd) AS mean_atd,
       avg(CASE WHEN dropoff_distance_km > 10 THEN 1.0 ELSE 0.0 END) AS long_share
FROM weekly
GROUP BY week_start_date, territory
"""

EXPORT_WEEKLY_RECONCILIATION_SQL = f"""
WITH weekly AS ({WEEKLY_SCHEDULE_SQL}),
ids AS (
    SELECT delivery_trip_uuid FROM weekly UNION SELECT delivery_trip_uuid FROM delivery_export
),
w AS (SELECT delivery_trip_uuid, count(*) AS n FROM weekly GROUP BY 1),
e AS (SELECT delivery_trip_uuid, count(*) AS n FROM delivery_export GROUP BY 1),
pairs AS (
    SELECT w.delivery_trip_uuid, max(abs(e."ATD" - w.atd)) AS gap
    FROM weekly w JOIN delivery_export e ON w.delivery_trip_uuid = e.delivery_trip_uuid
    WHERE e."ATD" IS NOT NULL AND w.atd IS NOT NULL
    GROUP BY 1
)
SELECT ids.delivery_trip_uuid,
       CAST(coalesce(w.n, 0) AS BIGINT) AS in_weekly,
       CAST(coalesce(e.n, 0) AS BIGINT) AS in_export,
       pairs.gap AS atd_gap,
       CASE WHEN w.n IS NOT NULL AND e.n IS NOT NULL THEN 'both'
            WHEN w.n IS NOT NULL THEN 'weekly_only' ELSE 'export_only' END AS status
FROM ids
LEFT JOIN w ON ids.delivery_trip_uuid = w.delivery_trip_uuid
LEFT JOIN e ON ids.delivery_trip_uuid = e.delivery_trip_uuid
LEFT JOIN pairs ON ids.delivery_trip_uuid = pairs.delivery_trip_uuid
"""

TRIP_RECORD_CONFLICTS_SQL = """
WITH repeated AS (
    SELECT delivery_trip_uuid FROM trip_records GROUP BY 1 HAVING count(*) >= 2
),
rows AS (SELECT t.* FROM trip_records t JOIN repeated USING (delivery_trip_uuid)),
per_column AS (
    SELECT delivery_trip_uuid,
           (count(DISTINCT workflow_uuid) + max(CASE WHEN workflow_uuid IS NULL THEN 1 ELSE 0 END) > 1)::INT
         + (count(DISTINCT driver_uuid) + max(CASE WHEN driver_uuid IS NULL THEN 1 ELSE 0 END) > 1)::INT
         + (count(DISTINCT courier_flow) + max(CASE WHEN courier_flow IS NULL THEN 1 ELSE 0 END) > 1)::INT
         + (count(DISTINCT restaurant_offered_timestamp_utc)
              + max(CASE WHEN restaurant_offered_timestamp_utc IS NULL THEN 1 ELSE 0 END) > 1)::INT
         + (count(DISTINCT order_final_state_timestamp_local)
              + max(CASE WHEN order_final_state_timestamp_local IS NULL THEN 1 ELSE 0 END) > 1)::INT
         + (count(DISTINCT eater_request_timestamp_local)
              + max(CASE WHEN eater_request_timestamp_local IS NULL THEN 1 ELSE 0 END) > 1)::INT
         + (count(DISTINCT geo_archetype) + max(CASE WHEN geo_archetype IS NULL THEN 1 ELSE 0 END) > 1)::INT
         + (count(DISTINCT merchant_surface) + max(CASE WHEN merchant_surface IS NULL THEN 1 ELSE 0 END) > 1)::INT
         + (count(DISTINCT total_distance_travelled)
              + max(CASE WHEN total_distance_travelled IS NULL THEN 1 ELSE 0 END) > 1)::INT
           AS conflicting_columns,
           count(*) AS record_rows
    FROM rows GROUP BY delivery_trip_uuid
),
versions AS (
    SELECT delivery_trip_uuid, count(*) AS versions FROM (SELECT DISTINCT * FROM rows) GROUP BY 1
)
SELECT p.delivery_trip_uuid, CAST(p.record_rows AS BIGINT) AS record_rows, CAST(v.versions AS BIGINT) AS versions,
       CAST(p.conflicting_columns AS BIGINT) AS conflicting_columns
FROM per_column p JOIN versions v USING (delivery_trip_uuid)
"""

WEEKLY_RESTATEMENT_SQL = rf"""
WITH settled AS ({WEEKLY_SCHEDULE_SQL.replace("SELECT week_start_date, strftime", "SELECT datestr, week_start_date, strftime")}),
reported AS (
    SELECT * FROM settled
    WHERE regexp_full_match(datestr, '\d{{4}}-\d{{2}}-\d{{2}}') AND CAST(try_strptime(datestr, '%Y-%m-%d') AS DATE) < week_start_date + 7
),
trip_times AS (
    SELECT DISTINCT ON (week_start_date, territory, delivery_trip_uuid) week_start_date, territory, atd
    FROM settled WHERE atd IS NOT NULL
    ORDER BY week_start_date, territory, delivery_trip_uuid, order_final_state_timestamp_local DESC, atd DESC
),
first AS (
    SELECT week_start_date, territory, count(*) AS n, count(DISTINCT delivery_trip_uuid) AS trips, avg(atd) AS atd
    FROM reported GROUP BY ALL
),
final AS (SELECT week_start_date, territory, count(DISTINCT delivery_trip_uuid) AS trips FROM settled GROUP BY ALL),
final_times AS (SELECT week_start_date, territory, avg(atd) AS atd FROM trip_times GROUP BY ALL)
SELECT s.week_start_date, s.territory,
       CAST(coalesce(r.n, 0) AS BIGINT) AS reported_orders, CAST(s.trips AS BIGINT) AS settled_orders,
       CAST(s.trips - coalesce(r.trips, 0) AS BIGINT) AS late_orders,
       CAST(coalesce(r.n - r.trips, 0) AS BIGINT) AS repeated_rows, r.atd AS reported_atd, t.atd AS settled_atd
FROM final s
LEFT JOIN first r ON r.week_start_date = s.week_start_date AND r.territory IS NOT DISTINCT FROM s.territory
LEFT JOIN final_times t ON t.week_start_date = s.week_start_date AND t.territory IS NOT DISTINCT FROM s.territory
"""
