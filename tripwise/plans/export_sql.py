"""Reference SQL (DuckDB dialect) for the export cleaning, feature and profile jobs.

The cleaning and feature steps are common table expressions that the
constants below share; each constant states one job's result.
"""

_MARK = "chr(92) || 'N'"  # the two-character missing marker, backslash and N

_TEXT = [
    "delivery_trip_uuid", "region", "territory", "country_name", "workflow_uuid", "driver_uuid", "courier_flow",
    "geo_archetype", "merchant_surface", "restaurant_offered_timestamp_utc", "order_final_state_timestamp_local",
    "eater_request_timestamp_local", "pickup_distance", "dropoff_distance",
]
_TS_RE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?"
_NUM_RE = r"[+-]?(\d+(\.\d*)?|\.\d+)"


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_TS_RE}') THEN TRY_CAST({c} AS TIMESTAMP) END"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_NUM_RE}') THEN TRY_CAST({c} AS DOUBLE) END"


_UNMARK = ", ".join(f"CASE WHEN contains({c}, {_MARK}) THEN NULL ELSE {c} END AS {c}" for c in _TEXT)
_ANY_MISSING = " OR ".join(f"{c} IS NULL OR {c} = {_MARK}" for c in _TEXT) + ' OR "ATD" IS NULL OR isnan("ATD")'

# Cleaning steps 1 to 5 (interim) and steps 2 to 4 only (typed, no row dropped).
CLEAN_CTES = f"""
kept AS (SELECT * FROM delivery_export WHERE NOT ({_ANY_MISSING})),
unmarked AS (SELECT {_UNMARK}, "ATD" FROM kept),
interim AS (
    SELECT delivery_trip_uuid, region, territory, country_name, workflow_uuid, driver_uuid, courier_flow,
           geo_archetype, merchant_surface,
           {_ts('order_final_state_timestamp_local')} AS order_final_state_timestamp_local,
           {_ts('eater_request_timestamp_local')} AS eater_request_timestamp_local,
           {_num('pickup_distance')} AS pickup_distance,
           {_num('dropoff_distance')} AS dropoff_distance,
           "ATD",
           timezone('America/Mexico_City', timezone('UTC', {_ts('restaurant_offered_timestamp_utc')}))
               AS restaurant_offered_timestamp_local
    FROM unmarked
),
typed AS (
    SELECT * REPLACE ({_num('pickup_distance')} AS pickup_distance, {_num('dropoff_distance')} AS dropoff_distance,
                      {_ts('restaurant_offered_timestamp_utc')} AS restaurant_offered_timestamp_utc,
                      {_ts('order_final_state_timestamp_local')} AS order_final_state_timestamp_local,
                      {_ts('eater_request_timestamp_local')} AS eater_request_timestamp_local)
    FROM (SELECT {_UNMARK}, "ATD" FROM delivery_export)
)
"""

_DICT_UNION = " UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM interim WHERE {c} IS NOT NULL"
    for c in ["courier_flow", "geo_archetype", "merchant_surface", "territory"]
)


def _code(c: str) -> str:
    return (f"coalesce((SELECT code FROM dictionary d WHERE d.column_name = '{c}' AND d.value = i.{c}), -1)"
            f"::INTEGER AS {c}_encoded")


FEATURE_CTES = CLEAN_CTES + f""",
dictionary AS (
    SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS code
    FROM ({_DICT_UNION})
),
f1 AS (
    SELECT i.*,
           hour(eater_request_timestamp_local)::INTEGER AS order_hour,
           (isodow(eater_request_timestamp_local) - 1)::INTEGER AS order_dayofweek,
           date_diff('microsecond', restaurant_offered_timestamp_local, order_final_state_timestamp_local) / 6e7
               AS delivery_duration_minutes,
           date_diff('microsecond', eater_request_timestamp_local, restaurant_offered_timestamp_local) / 6e7
               AS preparation_time_minutes,
           hour(order_final_state_timestamp_local)::INTEGER AS delivery_hour,
           pickup_distance + dropoff_distance AS total_distance_km,
           CASE WHEN dropoff_distance + 0.01 <> 0 THEN pickup_distance / (dropoff_distance + 0.01) END
               AS distance_ratio,
           (CASE WHEN dropoff_distance > 10 THEN 1 ELSE 0 END)::INTEGER AS long_delivery_flag,
           {_code('courier_flow')}, {_code('geo_archetype')}, {_code('merchant_surface')}, {_code('territory')},
           (CASE courier_flow WHEN 'Motorbike' THEN 1 WHEN 'EatsPartner' THEN 1 WHEN 'Logistics' THEN 2
                 WHEN 'RideShare' THEN 2 WHEN 'Fleet' THEN 2 WHEN 'SUV' THEN 3 WHEN 'Onboarder' THEN 3 ELSE 4 END
           )::INTEGER AS courier_flow_complexity_score,
           CASE WHEN "ATD" <> 0 THEN dropoff_distance / ("ATD" / 60) END AS estimated_speed_kmh
    FROM interim i
),
f2 AS (
    SELECT *,
           (CASE WHEN order_dayofweek IN (5, 6) THEN 1 ELSE 0 END)::INTEGER AS order_weekend,
           CASE WHEN order_hour BETWEEN 0 AND 5 THEN 'night' WHEN order_hour BETWEEN 6 AND 11 THEN 'morning'
                WHEN order_hour BETWEEN 12 AND 17 THEN 'afternoon' WHEN order_hour BETWEEN 18 AND 21 THEN 'evening'
                WHEN order_hour BETWEEN 22 AND 23 THEN 'night' END AS order_time_of_day,
           (CASE WHEN order_hour BETWEEN 12 AND 14 OR order_hour BETWEEN 18 AND 21 THEN 1 ELSE 0 END)::INTEGER
               AS is_peak_hour,
           (CASE WHEN dropoff_distance < 1 AND "ATD" > 40 THEN 1 ELSE 0 END)::INTEGER AS is_short_trip_long_time,
           CASE WHEN "ATD" + 0.01 <> 0 THEN preparation_time_minutes / ("ATD" + 0.01) END AS relative_prep_time,
           (CASE WHEN total_distance_km < 3 AND "ATD" > 45 THEN 1 ELSE 0 END)::INTEGER AS is_high_traffic_suspected,
           (CASE WHEN estimated_speed_kmh < 10 THEN 1 ELSE 0 END)::INTEGER AS speed_below_threshold,
           strftime(restaurant_offered_timestamp_local, '%Y-%m') AS year_month
    FROM f1
),
f3 AS (
    SELECT *,
           (CASE order_time_of_day WHEN 'afternoon' THEN 0 WHEN 'evening' THEN 1 WHEN 'morning' THEN 2
                 WHEN 'night' THEN 3 ELSE -1 END)::INTEGER AS order_time_of_day_encoded
    FROM f2
),
processed AS (
    SELECT f.delivery_trip_uuid, f.region, f.territory, f.country_name, f.workflow_uuid, f.driver_uuid,
           f.courier_flow, f.geo_archetype, f.merchant_surface, f.order_final_state_timestamp_local,
           f.eater_request_timestamp_local, f.pickup_distance, f.dropoff_distance, f."ATD",
           f.restaurant_offered_timestamp_local,
           f.order_hour, f.order_dayofweek, f.order_weekend, f.order_time_of_day, f.order_time_of_day_encoded,
           f.delivery_duration_minutes, f.preparation_time_minutes, f.delivery_hour, f.total_distance_km,
           f.distance_ratio, f.long_delivery_flag, f.courier_flow_encoded, f.geo_archetype_encoded,
           f.merchant_surface_encoded, f.territory_encoded, f.courier_flow_complexity_score, f.is_peak_hour,
           f.estimated_speed_kmh, f.is_short_trip_long_time, f.relative_prep_time, f.is_high_traffic_suspected,
           f.speed_below_threshold, r.rain, t.temp
    FROM f3 f
    LEFT JOIN weather_rain r ON f.territory IS NOT DISTINCT FROM r.territory
                            AND f.year_month IS NOT DISTINCT FROM r.year_month
    LEFT JOIN weather_temp t ON f.territory IS NOT DISTINCT FROM t.territory
                            AND f.year_month IS NOT DISTINCT FROM t.year_month
)
"""

CLEAN_DELIVERIES_SQL = f"WITH {CLEAN_CTES} SELECT * FROM interim"
STREAMING_CLEAN_DELIVERIES_SQL = CLEAN_DELIVERIES_SQL

CLEANING_REJECTS_SQL = f"""
SELECT delivery_trip_uuid, driver_uuid, territory, pickup_distance, dropoff_distance, "ATD",
       CASE {' '.join(f"WHEN {c} IS NULL OR {c} = {_MARK} THEN '{c}'" for c in _TEXT)}
            WHEN "ATD" IS NULL OR isnan("ATD") THEN 'ATD' END AS reason
FROM delivery_export
WHERE {_ANY_MISSING}
"""

DELIVERY_FEATURES_SQL = f"WITH {FEATURE_CTES} SELECT * FROM processed"
EXPORT_TO_PROCESSED_SQL = DELIVERY_FEATURES_SQL

ORDER_TIME_FEATURES_SQL = f"""
WITH {FEATURE_CTES}
SELECT delivery_trip_uuid, order_hour, order_dayofweek, order_weekend, order_time_of_day, order_time_of_day_encoded,
       is_peak_hour, delivery_hour
FROM f3
"""

STAGE_DURATIONS_SQL = f"""
WITH {FEATURE_CTES}
SELECT delivery_trip_uuid, preparation_time_minutes, delivery_duration_minutes FROM f3
"""

DISTANCE_FEATURES_SQL = f"""
WITH {FEATURE_CTES}
SELECT delivery_trip_uuid, total_distance_km, distance_ratio, long_delivery_flag FROM f3
"""

CATEGORY_CODES_SQL = f"""
WITH {FEATURE_CTES}
SELECT delivery_trip_uuid, courier_flow_encoded, geo_archetype_encoded, merchant_surface_encoded, territory_encoded,
       courier_flow_complexity_score
FROM f3
"""

SPEED_FLAGS_SQL = f"""
WITH {FEATURE_CTES}
SELECT delivery_trip_uuid, estimated_speed_kmh, is_short_trip_long_time, relative_prep_time,
       is_high_traffic_suspected, speed_below_threshold
FROM f3
"""

WEATHER_JOIN_SQL = f"WITH {FEATURE_CTES} SELECT delivery_trip_uuid, territory, rain, temp FROM processed"

CATEGORY_DICTIONARY_SQL = f"WITH {FEATURE_CTES} SELECT column_name, value, code FROM dictionary"

WEATHER_COVERAGE_SQL = f"""
WITH {CLEAN_CTES},
keys AS (
    SELECT territory, strftime(restaurant_offered_timestamp_local, '%Y-%m') AS year_month, count(*) AS deliveries
    FROM interim GROUP BY ALL
),
counted AS (
    SELECT k.territory, k.year_month, k.deliveries,
           (SELECT count(*) FROM weather_rain r WHERE r.territory IS NOT DISTINCT FROM k.territory
                                                AND r.year_month IS NOT DISTINCT FROM k.year_month) AS rain_rows,
           (SELECT count(*) FROM weather_temp t WHERE t.territory IS NOT DISTINCT FROM k.territory
                                                AND t.year_month IS NOT DISTINCT FROM k.year_month) AS temp_rows
    FROM keys k
)
SELECT territory, year_month, CAST(deliveries AS BIGINT) AS deliveries, CAST(rain_rows AS BIGINT) AS rain_rows,
       CAST(temp_rows AS BIGINT) AS temp_rows
FROM counted WHERE rain_rows <> 1 OR temp_rows <> 1
"""

ATD_DEFINITION_CHECK_SQL = f"""
WITH {CLEAN_CTES},
d AS (
    SELECT delivery_trip_uuid, "ATD",
           date_diff('microsecond', eater_request_timestamp_local, order_final_state_timestamp_local) / 6e7
               AS derived_atd
    FROM interim
)
SELECT delivery_trip_uuid, "ATD", derived_atd, "ATD" - derived_atd AS difference
FROM d WHERE "ATD" IS NOT NULL AND derived_atd IS NOT NULL AND abs("ATD" - derived_atd) > 0.01
"""

# --- profile of the raw export ---------------------------------------------------------

_ALL = _TEXT + ['"ATD"']

EXPORT_PREVIEW_SQL = f"""
SELECT {', '.join(_TEXT)}, "ATD" FROM delivery_export
ORDER BY {', '.join(f'{c} ASC NULLS FIRST' for c in _ALL)}
LIMIT 5
"""

EXPORT_TABLE_INFO_SQL = " UNION ALL ".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c.strip(chr(34))}' AS column_name, "
    f"'{'double' if c == chr(34) + 'ATD' + chr(34) else 'string'}' AS data_type, "
    f"count({c})::BIGINT AS non_null, count(*)::BIGINT AS total_rows FROM delivery_export"
    for i, c in enumerate(_ALL)
)

_LONG_TEXT = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM delivery_export" for c in _TEXT)

DESCRIBE_CATEGORICAL_SQL = f"""
WITH cells AS ({_LONG_TEXT}),
counts AS (SELECT column_name, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS r FROM counts
),
cols AS (SELECT DISTINCT column_name FROM cells)
SELECT cols.column_name,
       CAST(coalesce((SELECT sum(n) FROM counts c WHERE c.column_name = cols.column_name), 0) AS BIGINT) AS count,
       CAST((SELECT count(*) FROM counts c WHERE c.column_name = cols.column_name) AS BIGINT) AS "unique",
       (SELECT value FROM ranked x WHERE x.column_name = cols.column_name AND r = 1) AS top,
       CAST((SELECT n FROM ranked x WHERE x.column_name = cols.column_name AND r = 1) AS BIGINT) AS freq
FROM cols
"""

DISTINCT_VALUES_SQL = " UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM delivery_export"
    for c in ["region", "territory", "courier_flow", "geo_archetype", "merchant_surface"]
)

DUPLICATE_COUNT_SQL = """
SELECT CAST((SELECT count(*) FROM delivery_export) - (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_export))
            AS BIGINT) AS duplicate_rows,
       CAST((SELECT count(*) FROM delivery_export) AS BIGINT) AS total_rows
"""

SENTINEL_COUNTS_SQL = f"""
WITH cells AS ({_LONG_TEXT})
SELECT column_name, CAST(count(*) AS BIGINT) AS marker_cells
FROM cells WHERE value = {_MARK} GROUP BY column_name
"""

_HITS = " + ".join(f"(CASE WHEN contains({c}, {_MARK}) THEN 1 ELSE 0 END)" for c in _TEXT)

SENTINEL_ROWS_SQL = f"""
WITH tagged AS (SELECT delivery_trip_uuid, ({_HITS})::INTEGER AS marker_columns FROM delivery_export)
SELECT delivery_trip_uuid, marker_columns,
       (SELECT count(*) FILTER (WHERE marker_columns > 0) FROM tagged)::DOUBLE
           / (SELECT count(*) FROM tagged) AS share
FROM tagged WHERE marker_columns > 0
"""

_LONG_NUMERIC = """
    SELECT 'pickup_distance' AS column_name, pickup_distance AS value FROM typed
    UNION ALL SELECT 'dropoff_distance', dropoff_distance FROM typed
    UNION ALL SELECT 'ATD', "ATD" FROM typed
"""

DESCRIBE_NUMERIC_SQL = f"""
WITH {CLEAN_CTES}, cells AS ({_LONG_NUMERIC})
SELECT column_name, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM cells GROUP BY column_name
"""

_TYPED_TEXT = [c for c in _TEXT if c not in (
    "restaurant_offered_timestamp_utc", "order_final_state_timestamp_local", "eater_request_timestamp_local",
    "pickup_distance", "dropoff_distance")]

TOP_VALUES_SQL = f"""
WITH {CLEAN_CTES},
cells AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM typed" for c in _TYPED_TEXT)}),
counts AS (SELECT column_name, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS r FROM counts)
SELECT column_name, r::INTEGER AS rank, value, n::BIGINT AS rows FROM ranked WHERE r <= 10
"""

NUMERIC_HISTOGRAMS_SQL = f"""
WITH {CLEAN_CTES}, cells AS ({_LONG_NUMERIC}),
bounds AS (
    SELECT column_name,
           CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
           CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
    FROM cells WHERE value IS NOT NULL GROUP BY column_name
),
grid AS (
    SELECT b.column_name, g.bin::INTEGER AS bin, lo + (g.bin - 1) * ((hi - lo) / 30.0) AS bin_low,
           lo + g.bin * ((hi - lo) / 30.0) AS bin_high
    FROM bounds b, range(1, 31) g(bin)
),
placed AS (
    SELECT c.column_name,
           (SELECT max(bin) FROM grid g WHERE g.column_name = c.column_name AND g.bin_low <= c.value) AS bin
    FROM cells c WHERE c.value IS NOT NULL
)
SELECT g.column_name, g.bin, g.bin_low, g.bin_high,
       CAST((SELECT count(*) FROM placed p WHERE p.column_name = g.column_name AND p.bin = g.bin) AS BIGINT) AS rows
FROM grid g
"""

BOX_STATS_SQL = f"""
WITH {CLEAN_CTES}, cells AS ({_LONG_NUMERIC}),
q AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM cells WHERE value IS NOT NULL GROUP BY column_name
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.column_name, f.q1, f.median, f.q3,
       min(c.value) FILTER (WHERE c.value >= f.lo) AS whisker_low,
       max(c.value) FILTER (WHERE c.value <= f.hi) AS whisker_high,
       CAST(count(*) FILTER (WHERE c.value < f.lo OR c.value > f.hi) AS BIGINT) AS outliers
FROM f JOIN cells c ON c.column_name = f.column_name AND c.value IS NOT NULL
GROUP BY f.column_name, f.q1, f.median, f.q3
"""
