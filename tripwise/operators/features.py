"""The 24 delivery features that turn interim deliveries into the processed table.

All features are built-in column expressions evaluated in one projection.
The category codes need a dictionary fitted over the whole input; it is a
small aggregate joined back with a size-checked broadcast.  Weather is a
small monthly table per territory, joined the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.config import (
    CATEGORY_COLUMNS,
    COURIER_COMPLEXITY,
    COURIER_COMPLEXITY_DEFAULT,
    DAY_PART_CODES,
)
from tripwise.functions.columns import flag, minutes_between, safe_div, year_month
from tripwise.session import checkpointed

PROCESSED_FEATURES = [
    "order_hour",
    "order_dayofweek",
    "order_weekend",
    "order_time_of_day",
    "order_time_of_day_encoded",
    "delivery_duration_minutes",
    "preparation_time_minutes",
    "delivery_hour",
    "total_distance_km",
    "distance_ratio",
    "long_delivery_flag",
    "courier_flow_encoded",
    "geo_archetype_encoded",
    "merchant_surface_encoded",
    "territory_encoded",
    "courier_flow_complexity_score",
    "is_peak_hour",
    "estimated_speed_kmh",
    "is_short_trip_long_time",
    "relative_prep_time",
    "is_high_traffic_suspected",
    "speed_below_threshold",
    "rain",
    "temp",
]

REQUEST = "eater_request_timestamp_local"
OFFERED = "restaurant_offered_timestamp_local"
FINAL = "order_final_state_timestamp_local"


def day_part(hour: Column) -> Column:
    """night 0-5 and 22-23, morning 6-11, afternoon 12-17, evening 18-21; null stays null."""
    return (
        F.when(hour.between(0, 5), "night")
        .when(hour.between(6, 11), "morning")
        .when(hour.between(12, 17), "afternoon")
        .when(hour.between(18, 21), "evening")
        .when(hour.between(22, 23), "night")
    )


def day_part_code(part: Column) -> Column:
    """Alphabetical code of the day part, -1 for null."""
    mapping = F.create_map(*[x for k, v in DAY_PART_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, part), F.lit(-1)).cast("int")


def hour_features(df: DataFrame) -> DataFrame:
    """order_hour from the request time and delivery_hour from the final-state time."""
    return df.withColumns({
        "order_hour": F.hour(F.col(REQUEST)).cast("int"),
        "delivery_hour": F.hour(F.col(FINAL)).cast("int"),
    })


def weekday_features(df: DataFrame) -> DataFrame:
    """order_dayofweek (Monday 0) and order_weekend (Saturday or Sunday)."""
    dow = F.weekday(F.col(REQUEST))
    return df.withColumns({"order_dayofweek": dow.cast("int"), "order_weekend": flag(dow.isin(5, 6))})


def time_of_day(df: DataFrame) -> DataFrame:
    """order_time_of_day from the request hour."""
    return df.withColumn("order_time_of_day", day_part(F.hour(F.col(REQUEST))))


def time_of_day_code(df: DataFrame) -> DataFrame:
    """order_time_of_day_encoded: alphabetical code of the day part, -1 for null."""
    return df.withColumn("order_time_of_day_encoded", day_part_code(F.col("order_time_of_day")))


def is_peak_hour(df: DataFrame) -> DataFrame:
    """1 when the request hour is in 12-14 or 18-21."""
    hour = F.hour(F.col(REQUEST))
    return df.withColumn("is_peak_hour", flag(hour.between(12, 14) | hour.between(18, 21)))


def order_time_features(df: DataFrame) -> DataFrame:
    """Hour, weekday (Monday 0), weekend, day part and its code, peak hour, and final-state hour."""
    return is_peak_hour(time_of_day_code(time_of_day(weekday_features(hour_features(df)))))


def stage_durations(df: DataFrame) -> DataFrame:
    """Minutes from offer to final state and from request to offer, on local clocks."""
    return df.withColumns({
        "delivery_duration_minutes": minutes_between(F.col(OFFERED), F.col(FINAL)),
        "preparation_time_minutes": minutes_between(F.col(REQUEST), F.col(OFFERED)),
    })


def total_distance(df: DataFrame) -> DataFrame:
    return df.withColumn("total_distance_km", F.col("pickup_distance") + F.col("dropoff_distance"))


def distance_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn("distance_ratio", safe_div(F.col("pickup_distance"), F.col("dropoff_distance") + F.lit(0.01)))


def long_delivery_flag(df: DataFrame, long_km: float = 10.0) -> DataFrame:
    return df.withColumn("long_delivery_flag", flag(F.col("dropoff_distance") > F.lit(long_km)))


def distance_features(df: DataFrame, long_km: float = 10.0) -> DataFrame:
    """Total distance, pickup-to-dropoff ratio and the long-delivery flag."""
    return long_delivery_flag(distance_ratio(total_distance(df)), long_km)


def courier_complexity(c: Column) -> Column:
    mapping = F.create_map(*[x for k, v in COURIER_COMPLEXITY.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, c), F.lit(COURIER_COMPLEXITY_DEFAULT)).cast("int")


def fit_category_dictionary(df: DataFrame, cols: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column_name, value, code): zero-based rank of each distinct non-null value, by code point.

    The distinct values are aggregated across the cluster first; the rank
    window is partitioned by column, so it only ever sees each column's
    dictionary, never the fact rows.
    """
    values = (
        df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
        ])).alias("kv"))
        .select("kv.column_name", "kv.value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("column_name").orderBy("value")
    return values.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small derived table once and cut its lineage with a reliable checkpoint."""
    return checkpointed(df)


def apply_category_dictionary(df: DataFrame, dictionary: DataFrame, cols: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Add <col>_encoded from a fitted dictionary; unseen values and nulls get -1."""
    out = df
    for c in cols:
        lookup = dictionary.filter(F.col("column_name") == F.lit(c)).select(
            F.col("value").alias(f"__{c}_value"), F.col("code").alias(f"{c}_encoded")
        )
        out = out.join(lookup, F.col(c) == F.col(f"__{c}_value"), "left").drop(f"__{c}_value")
        out = out.withColumn(f"{c}_encoded", F.coalesce(F.col(f"{c}_encoded"), F.lit(-1)).cast("int"))
    return out


def category_codes(df: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """Integer codes of the four categories plus the courier complexity score."""
    if dictionary is None:
        dictionary = materialize(fit_category_dictionary(df))
    out = apply_category_dictionary(df, dictionary)
    return out.withColumn("courier_flow_complexity_score", courier_complexity(F.col("courier_flow")))


def estimated_speed_kmh(df: DataFrame) -> DataFrame:
    """Dropoff distance over ATD in hours; null when ATD is 0 or an operand is null."""
    return df.withColumn("estimated_speed_kmh", safe_div(F.col("dropoff_distance"), F.col("ATD") / F.lit(60.0)))


def is_short_trip_long_time(df: DataFrame) -> DataFrame:
    return df.withColumn("is_short_trip_long_time", flag((F.col("dropoff_distance") < 1) & (F.col("ATD") > 40)))


def relative_prep_time(df: DataFrame) -> DataFrame:
    return df.withColumn("relative_prep_time",
                         safe_div(F.col("preparation_time_minutes"), F.col("ATD") + F.lit(0.01)))


def is_high_traffic_suspected(df: DataFrame) -> DataFrame:
    return df.withColumn("is_high_traffic_suspected",
                         flag((F.col("total_distance_km") < 3) & (F.col("ATD") > 45)))


def speed_below_threshold(df: DataFrame, slow_kmh: float = 10.0) -> DataFrame:
    return df.withColumn("speed_below_threshold", flag(F.col("estimated_speed_kmh") < F.lit(slow_kmh)))


def speed_flags(df: DataFrame, slow_kmh: float = 10.0) -> DataFrame:
    """Speed over the dropoff leg and the efficiency flags; needs durations and distances first."""
    df = relative_prep_time(is_short_trip_long_time(estimated_speed_kmh(df)))
    return speed_below_threshold(is_high_traffic_suspected(df), slow_kmh)


def weather_join(df: DataFrame, rain: DataFrame, temp: DataFrame) -> DataFrame:
    """Monthly rain, then temperature, of the delivery's territory and local offer month.

    Keys match exactly and null-safely; a key repeated in a weather table
    repeats the delivery row, and a row without a match keeps null weather.
    """
    keyed = df.withColumn("__year_month", year_month(F.col(OFFERED)))
    for table, value in ((rain, "rain"), (temp, "temp")):
        side = table.select(
            F.col("territory").alias("__w_territory"),
            F.col("year_month").alias("__w_year_month"),
            F.col(value),
        )
        cond = F.col("territory").eqNullSafe(F.col("__w_territory")) & F.col("__year_month").eqNullSafe(
            F.col("__w_year_month")
        )
        keyed = keyed.join(side, cond, "left").drop("__w_territory", "__w_year_month")
    return keyed.drop("__year_month")


def measured_features(interim: DataFrame, rain: DataFrame, temp: DataFrame) -> DataFrame:
    """All features but the category codes, which alone need a dictionary of the whole batch."""
    df = distance_features(stage_durations(order_time_features(interim)))
    return weather_join(speed_flags(df), rain, temp)


def delivery_features(interim: DataFrame, rain: DataFrame, temp: DataFrame,
                      dictionary: DataFrame | None = None) -> DataFrame:
    """Interim columns followed by the 24 features in their fixed order."""
    df = measured_features(category_codes(interim, dictionary), rain, temp)
    return df.select(*interim.columns, *PROCESSED_FEATURES)
