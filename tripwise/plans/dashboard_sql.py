"""Reference SQL (DuckDB dialect) for the dashboard and modelling-preparation jobs."""

from tripwise.config import FEATURES
from tripwise.plans.export_sql import CLEAN_CTES, FEATURE_CTES

# Report rows: processed deliveries requested between midnight of the first and of the last request date.
REPORT_CTES = FEATURE_CTES + """,
bounds AS (
    SELECT min(CAST(eater_request_timestamp_local AS DATE)) AS first_date,
           max(CAST(eater_request_timestamp_local AS DATE)) AS last_date
    FROM processed
),
report AS (
    SELECT p.* FROM processed p, bounds b
    WHERE p.eater_request_timestamp_local >= CAST(b.first_date AS TIMESTAMP)
      AND p.eater_request_timestamp_local <= CAST(b.last_date AS TIMESTAMP)
)
"""

DATE_BOUNDS_SQL = f"WITH {REPORT_CTES} SELECT first_date, last_date FROM bounds"

DATE_RANGE_FILTER_SQL = f"""
WITH {REPORT_CTES} SELECT delivery_trip_uuid, eater_request_timestamp_local, "ATD" FROM report
"""

KPI_SUMMARY_SQL = f"""
WITH {REPORT_CTES}
SELECT avg("ATD") AS avg_atd, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT driver_uuid) AS BIGINT) AS unique_couriers,
       CASE WHEN count(*) > 0 THEN 100.0 * sum(long_delivery_flag) / count(*) END AS long_delivery_pct,
       avg(total_distance_km) AS avg_total_distance
FROM report
"""

ATD_TREND_WEEKLY_SQL = f"""
WITH {REPORT_CTES}
SELECT CAST(date_trunc('week', eater_request_timestamp_local) AS DATE) AS period, avg("ATD") AS mean_atd
FROM report GROUP BY 1
"""

ATD_TREND_DAILY_SQL = f"""
WITH {REPORT_CTES}
SELECT CAST(eater_request_timestamp_local AS DATE) AS period, avg("ATD") AS mean_atd FROM report GROUP BY 1
"""

ATD_TREND_MONTHLY_SQL = f"""
WITH {REPORT_CTES}
SELECT CAST(date_trunc('month', eater_request_timestamp_local) AS DATE) AS period, avg("ATD") AS mean_atd,
       CAST(count(*) AS BIGINT) AS orders
FROM report GROUP BY 1
"""

ATD_TREND_BY_CATEGORY_SQL = f"""
WITH {REPORT_CTES},
cells AS (
    SELECT 'territory' AS category_name, territory AS category_value, * FROM report
    UNION ALL SELECT 'courier_flow', courier_flow, * FROM report
    UNION ALL SELECT 'geo_archetype', geo_archetype, * FROM report
    UNION ALL SELECT 'merchant_surface', merchant_surface, * FROM report
)
SELECT category_name, category_value, CAST(date_trunc('week', eater_request_timestamp_local) AS DATE) AS period,
       avg("ATD") AS mean_atd
FROM cells WHERE category_value IS NOT NULL GROUP BY 1, 2, 3
"""

_RANGE = """,
range_bounds AS (SELECT min("ATD") AS lo, quantile_cont("ATD", 0.99) AS hi FROM report),
ranged AS (SELECT r.*, b.lo, b.hi FROM report r, range_bounds b WHERE r."ATD" BETWEEN b.lo AND b.hi)
"""

ATD_RANGE_FILTER_SQL = f"""
WITH {REPORT_CTES}{_RANGE} SELECT delivery_trip_uuid, "ATD", lo, hi FROM ranged
"""

ATD_HISTOGRAM_SQL = f"""
WITH {REPORT_CTES}{_RANGE},
span AS (
    SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi
    FROM range_bounds
),
grid AS (
    SELECT g.bin::INTEGER AS bin, lo + (g.bin - 1) * ((hi - lo) / 50.0) AS bin_low,
           lo + g.bin * ((hi - lo) / 50.0) AS bin_high
    FROM span, range(1, 51) g(bin)
),
placed AS (SELECT (SELECT max(bin) FROM grid WHERE bin_low <= r."ATD") AS bin FROM ranged r)
SELECT bin, bin_low, bin_high, CAST((SELECT count(*) FROM placed p WHERE p.bin = g.bin) AS BIGINT) AS rows
FROM grid g
"""

_MEAN_BY = "WITH {ctes} SELECT {key}, avg(\"ATD\") AS mean_atd FROM report WHERE {key} IS NOT NULL GROUP BY {key}"

ATD_BY_HOUR_SQL = _MEAN_BY.format(ctes=REPORT_CTES, key="order_hour")
ATD_BY_PEAK_SQL = _MEAN_BY.format(ctes=REPORT_CTES, key="is_peak_hour")
ATD_BY_WEEKEND_SQL = _MEAN_BY.format(ctes=REPORT_CTES, key="order_weekend")

ATD_BY_WEEKDAY_SQL = f"""
WITH {REPORT_CTES},
days(order_dayofweek, day_name) AS (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
                                           (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday'))
SELECT d.order_dayofweek::INTEGER AS order_dayofweek, d.day_name,
       (SELECT avg("ATD") FROM report r WHERE r.order_dayofweek = d.order_dayofweek) AS mean_atd
FROM days d
"""

ATD_BY_TIME_OF_DAY_SQL = f"""
WITH {REPORT_CTES},
parts(order_time_of_day) AS (VALUES ('afternoon'), ('evening'), ('morning'), ('night'))
SELECT p.order_time_of_day,
       (SELECT avg("ATD") FROM report r WHERE r.order_time_of_day = p.order_time_of_day) AS mean_atd
FROM parts p
"""

_PERIODS = """
    SELECT 'daily' AS grain, CAST(eater_request_timestamp_local AS DATE) AS period, * FROM report
    UNION ALL SELECT 'weekly', CAST(date_trunc('week', eater_request_timestamp_local) AS DATE), * FROM report
    UNION ALL SELECT 'monthly', CAST(date_trunc('month', eater_request_timestamp_local) AS DATE), * FROM report
"""

VOLUME_BY_PERIOD_SQL = f"""
WITH {REPORT_CTES}, periods AS ({_PERIODS})
SELECT grain, period, CAST(count(*) AS BIGINT) AS number_of_orders,
       CAST(count(DISTINCT driver_uuid) AS BIGINT) AS number_of_couriers
FROM periods GROUP BY 1, 2
"""

LATE_ORDER_COUNTS_SQL = f"""
WITH {REPORT_CTES}, periods AS ({_PERIODS})
SELECT grain, period, CAST(count(*) FILTER (WHERE long_delivery_flag = 1) AS BIGINT) AS number_of_late_orders,
       CAST(count(*) FILTER (WHERE long_delivery_flag <> 1) AS BIGINT) AS number_of_on_time_orders
FROM periods GROUP BY 1, 2
"""

STANDARDIZE_SQL = f"""
WITH {FEATURE_CTES},
s AS (
    SELECT avg(pickup_distance) AS m1, stddev_samp(pickup_distance) AS s1,
           avg(dropoff_distance) AS m2, stddev_samp(dropoff_distance) AS s2,
           avg(total_distance_km) AS m3, stddev_samp(total_distance_km) AS s3,
           avg("ATD") AS m4, stddev_samp("ATD") AS s4
    FROM processed
)
SELECT delivery_trip_uuid,
       CASE WHEN s1 > 0 THEN (pickup_distance - m1) / s1 END AS z_pickup_distance,
       CASE WHEN s2 > 0 THEN (dropoff_distance - m2) / s2 END AS z_dropoff_distance,
       CASE WHEN s3 > 0 THEN (total_distance_km - m3) / s3 END AS z_total_distance_km,
       CASE WHEN s4 > 0 THEN ("ATD" - m4) / s4 END AS "z_ATD"
FROM processed, s
"""

ATD_VS_WEATHER_SQL = f"""
WITH {FEATURE_CTES}
SELECT territory, strftime(restaurant_offered_timestamp_local, '%Y-%m') AS year_month,
       CAST(count(*) AS BIGINT) AS orders, avg("ATD") AS mean_atd, avg(speed_below_threshold) AS slow_share,
       min(rain) AS rain, min(temp) AS temp
FROM processed GROUP BY 1, 2
"""

COURIER_ACTIVITY_SQL = f"""
WITH {REPORT_CTES}
SELECT driver_uuid, CAST(date_trunc('week', eater_request_timestamp_local) AS DATE) AS week,
       CAST(count(*) AS BIGINT) AS trips, avg("ATD") AS mean_atd, avg(speed_below_threshold) AS slow_share,
       CAST(count(DISTINCT territory) AS BIGINT) AS territories
FROM report WHERE driver_uuid IS NOT NULL GROUP BY 1, 2
"""

# --- preparation of training rows ----------------------------------------------------

TRAINING_CTES = FEATURE_CTES + """,
valid AS (SELECT * FROM processed WHERE "ATD" IS NOT NULL AND "ATD" > 0),
wb AS (
    SELECT quantile_cont("ATD", 0.01) AS a_lo, quantile_cont("ATD", 0.99) AS a_hi,
           quantile_cont(pickup_distance, 0.01) AS p_lo, quantile_cont(pickup_distance, 0.99) AS p_hi,
           quantile_cont(dropoff_distance, 0.01) AS d_lo, quantile_cont(dropoff_distance, 0.99) AS d_hi,
           quantile_cont(total_distance_km, 0.01) AS t_lo, quantile_cont(total_distance_km, 0.99) AS t_hi
    FROM valid
),
clipped AS (
    SELECT DISTINCT v.* REPLACE (
        CASE WHEN "ATD" < a_lo THEN a_lo WHEN "ATD" > a_hi THEN a_hi ELSE "ATD" END AS "ATD",
        CASE WHEN pickup_distance < p_lo THEN p_lo WHEN pickup_distance > p_hi THEN p_hi ELSE pickup_distance END
            AS pickup_distance,
        CASE WHEN dropoff_distance < d_lo THEN d_lo WHEN dropoff_distance > d_hi THEN d_hi ELSE dropoff_distance END
            AS dropoff_distance,
        CASE WHEN total_distance_km < t_lo THEN t_lo WHEN total_distance_km > t_hi THEN t_hi
             ELSE total_distance_km END AS total_distance_km)
    FROM valid v, wb
),
frame AS (
    SELECT * FROM (
    SELECT delivery_trip_uuid, restaurant_offered_timestamp_local, pickup_distance, dropoff_distance, order_hour,
           order_dayofweek, order_weekend, order_time_of_day_encoded, delivery_duration_minutes,
           preparation_time_minutes, delivery_hour, total_distance_km, distance_ratio, long_delivery_flag,
           courier_flow_encoded, geo_archetype_encoded, merchant_surface_encoded, territory_encoded,
           courier_flow_complexity_score, is_peak_hour, estimated_speed_kmh, is_short_trip_long_time,
           relative_prep_time, is_high_traffic_suspected, speed_below_threshold, rain, temp, "ATD"
    FROM clipped)
    WHERE COLUMNS(* EXCLUDE (delivery_trip_uuid, restaurant_offered_timestamp_local)) IS NOT NULL
)
"""

WINSORIZE_BOUNDS_SQL = f"""
WITH {TRAINING_CTES}
SELECT 'ATD' AS column_name, a_lo AS lower, a_hi AS upper FROM wb
UNION ALL SELECT 'pickup_distance', p_lo, p_hi FROM wb
UNION ALL SELECT 'dropoff_distance', d_lo, d_hi FROM wb
UNION ALL SELECT 'total_distance_km', t_lo, t_hi FROM wb
"""

PREPARE_TRAINING_ROWS_SQL = f"""
WITH {TRAINING_CTES}
SELECT delivery_trip_uuid, restaurant_offered_timestamp_local, "ATD", pickup_distance, dropoff_distance,
       total_distance_km
FROM clipped
"""

MODEL_FRAME_SQL = f"WITH {TRAINING_CTES} SELECT * FROM frame"

TEMPORAL_SPLIT_SQL = f"""
WITH {TRAINING_CTES}
SELECT delivery_trip_uuid, restaurant_offered_timestamp_local,
       CASE month(restaurant_offered_timestamp_local) WHEN 3 THEN 'train' ELSE 'test' END AS split
FROM frame WHERE month(restaurant_offered_timestamp_local) IN (3, 4)
"""

# Final state of the running daily aggregates over the whole export (no date-range filter).
STREAMING_DAILY_ATD_SQL = f"""
WITH {FEATURE_CTES}
SELECT territory, CAST(eater_request_timestamp_local AS DATE) AS period, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT driver_uuid) AS BIGINT) AS couriers, avg("ATD") AS mean_atd
FROM interim GROUP BY 1, 2
"""

ATD_BY_WEEKDAY_HOUR_SQL = f"""
WITH {REPORT_CTES}
SELECT order_dayofweek, order_hour, CAST(count(*) AS BIGINT) AS orders, avg("ATD") AS mean_atd
FROM report WHERE order_dayofweek IS NOT NULL AND order_hour IS NOT NULL GROUP BY 1, 2
"""

ATD_SERVICE_LEVELS_SQL = f"""
WITH {REPORT_CTES}
SELECT territory, CAST(date_trunc('week', eater_request_timestamp_local) AS DATE) AS week,
       CAST(count(*) AS BIGINT) AS timed_orders,
       avg(CASE WHEN "ATD" > 45 THEN 1.0 ELSE 0.0 END) AS share_over_45,
       avg(CASE WHEN "ATD" > 60 THEN 1.0 ELSE 0.0 END) AS share_over_60
FROM report WHERE "ATD" IS NOT NULL AND eater_request_timestamp_local IS NOT NULL GROUP BY 1, 2
"""

# The dashboard's queries over the deliveries of a chosen date range, one below the other.
_SELECTED_CTES = FEATURE_CTES + """,
report AS (
    SELECT * FROM processed
    WHERE eater_request_timestamp_local BETWEEN TIMESTAMP '2025-03-10' AND TIMESTAMP '2025-04-07'
)
"""


def _panel(panel: str, item: str, value: str, sql: str, period: str = "CAST(NULL AS DATE)") -> str:
    chosen = sql.replace(REPORT_CTES, _SELECTED_CTES)
    return f"SELECT '{panel}' AS panel, CAST({item} AS VARCHAR) AS item, {period} AS period, CAST({value} AS DOUBLE) AS value FROM ({chosen})"


_SLOPES_SQL = " UNION ALL ".join(
    f"SELECT '{x}' AS x_name, (WITH {REPORT_CTES} SELECT regr_slope(\"ATD\", {x}) FROM report) AS slope"
    for x in ["pickup_distance", "dropoff_distance", "total_distance_km", "preparation_time_minutes"])

DASHBOARD_SELECTION_SQL = " UNION ALL ".join([
    *[_panel("kpi", f"'{item}'", item, KPI_SUMMARY_SQL)
      for item in ["avg_atd", "total_orders", "unique_couriers", "long_delivery_pct", "avg_total_distance"]],
    _panel("trend", "'all'", "mean_atd", ATD_TREND_DAILY_SQL, "period"),
    _panel("category_trend", "category_value", "mean_atd",
           ATD_TREND_BY_CATEGORY_SQL.replace("CAST(date_trunc('week', eater_request_timestamp_local) AS DATE)", "CAST(eater_request_timestamp_local AS DATE)"),
           "period") + " WHERE category_name = 'courier_flow'",
    _panel("hour", "order_hour", "mean_atd", ATD_BY_HOUR_SQL),
    _panel("weekday", "order_dayofweek", "mean_atd", ATD_BY_WEEKDAY_SQL),
    _panel("time_of_day", "order_time_of_day", "mean_atd", ATD_BY_TIME_OF_DAY_SQL),
    _panel("peak", "is_peak_hour", "mean_atd", ATD_BY_PEAK_SQL),
    _panel("weekend", "order_weekend", "mean_atd", ATD_BY_WEEKEND_SQL),
    _panel("histogram", "bin", "rows", ATD_HISTOGRAM_SQL),
    _panel("slope", "x_name", "slope", _SLOPES_SQL),
])

# Both weeks of each comparison side by side, one row per value that either holds.
ATD_CHANGE_DRIVERS_SQL = f"""
WITH {REPORT_CTES},
cells AS (
    SELECT CAST(date_trunc('week', eater_request_timestamp_local) AS DATE) AS week, "ATD" AS atd,
           unnest([{{'name': 'territory', 'val': territory}}, {{'name': 'courier_flow', 'val': courier_flow}},
                   {{'name': 'geo_archetype', 'val': geo_archetype}}, {{'name': 'merchant_surface', 'val': merchant_surface}}]) AS c
    FROM report WHERE "ATD" IS NOT NULL
),
weeks AS (SELECT week, count(*) / 4 AS n, avg(atd) AS mean FROM cells GROUP BY 1),
groups AS (SELECT week, c.name AS name, c.val AS val, count(*) AS n, avg(atd) AS mean FROM cells GROUP BY ALL),
compared AS (SELECT b.week, a.week AS before, a.n AS n0, b.n AS n1, a.mean AS m0, b.mean AS m1 FROM weeks a JOIN weeks b ON b.week = a.week + 7),
found AS (SELECT DISTINCT w.*, g.name, g.val FROM compared w JOIN groups g ON g.week IN (w.week, w.before)),
sides AS (
    SELECT f.*, coalesce(b.n, 0) AS orders, coalesce(a.n, 0) / f.n0 AS s0, coalesce(b.n, 0) / f.n1 AS s1,
           coalesce(a.mean, b.mean) AS g0, coalesce(b.mean, a.mean) AS g1
    FROM found f
    LEFT JOIN groups a ON a.week = f.before AND a.name = f.name AND a.val IS NOT DISTINCT FROM f.val
    LEFT JOIN groups b ON b.week = f.week AND b.name = f.name AND b.val IS NOT DISTINCT FROM f.val
)
SELECT week, name AS category_name, val AS category_value, CAST(orders AS BIGINT) AS orders,
       (s1 - s0) * (g0 + g1 - m0 - m1) / 2 AS mix_effect, (g1 - g0) * (s0 + s1) / 2 AS pace_effect
FROM sides
"""

SLOW_SEGMENTS_SQL = f"""
WITH {CLEAN_CTES},
valid AS (SELECT DISTINCT * FROM interim WHERE "ATD" > 0),
limits AS (SELECT quantile_cont("ATD", 0.01) AS lo, quantile_cont("ATD", 0.99) AS hi FROM valid),
clipped AS (
    SELECT territory, courier_flow, geo_archetype, merchant_surface, least(greatest("ATD", lo), hi) AS atd,
           CASE WHEN hour(eater_request_timestamp_local) IN (22, 23, 0, 1, 2, 3, 4, 5) THEN 'night'
                WHEN hour(eater_request_timestamp_local) <= 11 THEN 'morning'
                WHEN hour(eater_request_timestamp_local) <= 17 THEN 'afternoon'
                WHEN hour(eater_request_timestamp_local) <= 21 THEN 'evening' END AS order_time_of_day
    FROM valid, limits
),
overall AS (SELECT avg(atd) AS mean FROM clipped)
SELECT territory, courier_flow, geo_archetype, merchant_surface, order_time_of_day,
       CAST(count(*) AS BIGINT) AS orders, avg(atd) AS mean_atd, sum(atd - mean) AS excess_minutes
FROM clipped, overall
GROUP BY CUBE (territory, courier_flow, geo_archetype, merchant_surface, order_time_of_day)
HAVING GROUPING(territory, courier_flow, geo_archetype, merchant_surface, order_time_of_day) < 31
   AND (GROUPING(territory) = 1 OR territory IS NOT NULL)
   AND (GROUPING(courier_flow) = 1 OR courier_flow IS NOT NULL)
   AND (GROUPING(geo_archetype) = 1 OR geo_archetype IS NOT NULL)
   AND (GROUPING(merchant_surface) = 1 OR merchant_surface IS NOT NULL)
   AND (GROUPING(order_time_of_day) = 1 OR order_time_of_day IS NOT NULL)
"""

_FEATURE_CELLS = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, month(restaurant_offered_timestamp_local) AS m, CAST({f} AS DOUBLE) AS v FROM processed" for f in FEATURES
)

FEATURE_DRIFT_SQL = f"""
WITH {FEATURE_CTES},
cells AS ({_FEATURE_CELLS}),
totals AS (
    SELECT feature, count(*) FILTER (m = 3) AS rows3, count(*) FILTER (m = 4) AS rows4,
           count(v) FILTER (m = 3) AS n3, count(v) FILTER (m = 4) AS n4
    FROM cells GROUP BY feature
),
counted AS (SELECT feature, v, count(*) FILTER (m = 3) AS c3, count(*) FILTER (m = 4) AS c4 FROM cells WHERE v IS NOT NULL GROUP BY feature, v),
steps AS (
    SELECT feature, c3 / nullif(n3, 0) - c4 / nullif(n4, 0) AS step,
           sum(c3) OVER w / nullif(n3, 0) - sum(c4) OVER w / nullif(n4, 0) AS gap
    FROM counted JOIN totals USING (feature) WINDOW w AS (PARTITION BY feature ORDER BY v)
),
distances AS (SELECT feature, CASE WHEN feature LIKE '%\\_encoded' ESCAPE '\\' THEN sum(abs(step)) / 2 ELSE max(abs(gap)) END AS distance FROM steps GROUP BY feature)
SELECT feature, (rows3 - n3) / nullif(rows3, 0) AS train_null_share, (rows4 - n4) / nullif(rows4, 0) AS test_null_share, distance
FROM totals LEFT JOIN distances USING (feature)
"""
