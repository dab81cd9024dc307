"""Jobs over the raw delivery export: cleaning, features, profiling and checks.

``processed_deliveries`` is the lazily planned chain raw -> clean ->
features that the reports and the models start from; the whole notebook
job ``export_to_processed`` also writes the interim and processed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.config import DIMENSION_COLUMNS, EXPORT_COLUMNS
from tripwise.functions.columns import minutes_between
from tripwise.operators import cleaning, features, profiling
from tripwise.operators.audits import weather_coverage
from tripwise.session import work_dir
from tripwise.sources.readers import file_format, scan_by_extension, scan_csv
from tripwise.sources.sinks import sink_csv, sink_parquet
from tripwise.sources.tables import export_tables, read_table

NUMERIC_EXPORT_COLUMNS = ["pickup_distance", "dropoff_distance", "ATD"]


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw export from CSV: missing-value words are null, all other text is left as it is."""
    return scan_csv(spark, path, cleaning.EXPORT_SCHEMA)


def interim_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_deliveries(read_table(spark, source_dir, "delivery_export"))


def processed_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned export plus the 24 features: the processed table, planned lazily."""
    t = export_tables(spark, source_dir)
    interim = cleaning.clean_deliveries(t.delivery_export)
    return features.delivery_features(interim, t.weather_rain, t.weather_temp)


def measured_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The processed table without category codes: all that reports read, and no dictionary to fit."""
    t = export_tables(spark, source_dir)
    return features.measured_features(cleaning.clean_deliveries(t.delivery_export), t.weather_rain, t.weather_temp)


def typed_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The export after cleaning steps 2 to 4, no rows dropped (for profiling)."""
    return cleaning.type_export(read_table(spark, source_dir, "delivery_export"))


def clean_deliveries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the export, write interim Parquet and CSV plus the rejects, return the interim rows."""
    out = work_dir(spark, "interim")
    raw = read_table(spark, source_dir, "delivery_export")
    interim = cleaning.clean_deliveries(raw)
    sink_parquet(interim, f"{out}/interim.parquet")
    sink_csv(interim, f"{out}/interim.csv")
    sink_parquet(cleaning.cleaning_rejects(raw), f"{out}/quarantine.parquet")
    return spark.read.parquet(f"{out}/interim.parquet")


def cleaning_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows dropped by cleaning, written to a quarantine folder, with their reason."""
    out = work_dir(spark, "quarantine")
    rejects = cleaning.cleaning_rejects(read_table(spark, source_dir, "delivery_export"))
    sink_parquet(rejects, f"{out}/rejects.parquet")
    return spark.read.parquet(f"{out}/rejects.parquet").select(
        "delivery_trip_uuid", "driver_uuid", "territory", "pickup_distance", "dropoff_distance", "ATD", "reason"
    )


def export_to_processed(spark: SparkSession, export_path: str, rain_path: str, temp_path: str,
                        interim_parquet: str, interim_csv: str, processed_path: str,
                        dictionary_path: str | None = None) -> DataFrame:
    """Read inputs by suffix, clean, save interim (Parquet and CSV), add features, save processed.

    The category dictionary fitted on the batch is saved beside the
    processed table (``<processed>.dictionary.parquet`` unless a path is
    given), so models trained on it can code later batches the same way.
    """
    for p in (interim_parquet, interim_csv, processed_path):
        file_format(p)
    raw = scan_by_extension(spark, export_path, cleaning.EXPORT_SCHEMA)
    rain = scan_by_extension(spark, rain_path)
    temp = scan_by_extension(spark, temp_path)
    interim = cleaning.clean_deliveries(raw)
    sink_parquet(interim, interim_parquet)
    sink_csv(interim, interim_csv)
    interim = spark.read.parquet(interim_parquet)
    dictionary = features.materialize(features.fit_category_dictionary(interim))
    sink_parquet(dictionary, dictionary_path or dictionary_path_for(processed_path))
    processed = features.delivery_features(interim, rain, temp, dictionary)
    sink_parquet(processed, processed_path)
    return spark.read.parquet(processed_path)


def dictionary_path_for(processed_path: str) -> str:
    return processed_path.rstrip("/").rsplit(".", 1)[0] + ".dictionary.parquet"


def export_to_processed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    out = work_dir(spark, "notebook")
    base = source_dir.rstrip("/")
    return export_to_processed(
        spark,
        f"{base}/delivery_export.parquet",
        f"{base}/weather_rain.parquet",
        f"{base}/weather_temp.parquet",
        f"{out}/interim.parquet",
        f"{out}/interim.csv",
        f"{out}/processed.parquet",
    )


def delivery_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return processed_deliveries(spark, source_dir)


def order_time_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = features.order_time_features(interim_deliveries(spark, source_dir))
    return df.select("delivery_trip_uuid", "order_hour", "order_dayofweek", "order_weekend", "order_time_of_day",
                     "order_time_of_day_encoded", "is_peak_hour", "delivery_hour")


def stage_durations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = features.stage_durations(interim_deliveries(spark, source_dir))
    return df.select("delivery_trip_uuid", "preparation_time_minutes", "delivery_duration_minutes")


def distance_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = features.distance_features(interim_deliveries(spark, source_dir))
    return df.select("delivery_trip_uuid", "total_distance_km", "distance_ratio", "long_delivery_flag")


def category_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = features.category_codes(interim_deliveries(spark, source_dir))
    return df.select("delivery_trip_uuid", "courier_flow_encoded", "geo_archetype_encoded",
                     "merchant_surface_encoded", "territory_encoded", "courier_flow_complexity_score")


def speed_flags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = features.distance_features(features.stage_durations(interim_deliveries(spark, source_dir)))
    df = features.speed_flags(df)
    return df.select("delivery_trip_uuid", "estimated_speed_kmh", "is_short_trip_long_time", "relative_prep_time",
                     "is_high_traffic_suspected", "speed_below_threshold")


def weather_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = export_tables(spark, source_dir)
    df = features.weather_join(cleaning.clean_deliveries(t.delivery_export), t.weather_rain, t.weather_temp)
    return df.select("delivery_trip_uuid", "territory", "rain", "temp")


def category_dictionary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the dictionary on the cleaned batch and save it; returns the saved table."""
    out = work_dir(spark, "dictionary")
    dictionary = features.fit_category_dictionary(interim_deliveries(spark, source_dir))
    sink_parquet(dictionary, f"{out}/category_dictionary.parquet")
    return spark.read.parquet(f"{out}/category_dictionary.parquet")


def weather_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = export_tables(spark, source_dir)
    return weather_coverage(cleaning.clean_deliveries(t.delivery_export), t.weather_rain, t.weather_temp)


def atd_definition_check(interim: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rows whose ATD differs from final minus request time by more than the tolerance."""
    derived = minutes_between(F.col("eater_request_timestamp_local"), F.col("order_final_state_timestamp_local"))
    return (
        interim.select("delivery_trip_uuid", "ATD", derived.alias("derived_atd"))
        .filter(F.col("ATD").isNotNull() & F.col("derived_atd").isNotNull())
        .withColumn("difference", F.col("ATD") - F.col("derived_atd"))
        .filter(F.abs(F.col("difference")) > tolerance)
    )


def atd_definition_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return atd_definition_check(interim_deliveries(spark, source_dir))


# --- profile of the raw export -------------------------------------------------


def export_preview_job(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    raw = read_table(spark, source_dir, "delivery_export").select(*EXPORT_COLUMNS)
    return profiling.preview(raw, ["delivery_trip_uuid"], n)


def export_table_info_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.table_info(read_table(spark, source_dir, "delivery_export").select(*EXPORT_COLUMNS))


def describe_categorical_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.describe_categorical(read_table(spark, source_dir, "delivery_export").select(*EXPORT_COLUMNS))


def distinct_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.distinct_values(read_table(spark, source_dir, "delivery_export"), DIMENSION_COLUMNS)


def duplicate_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.duplicate_count(read_table(spark, source_dir, "delivery_export").select(*EXPORT_COLUMNS))


def sentinel_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.sentinel_counts(read_table(spark, source_dir, "delivery_export").select(*EXPORT_COLUMNS))


def sentinel_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.sentinel_rows(read_table(spark, source_dir, "delivery_export").select(*EXPORT_COLUMNS))


def describe_numeric_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.describe_numeric(typed_export(spark, source_dir), NUMERIC_EXPORT_COLUMNS)


def top_values_job(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return profiling.top_values(typed_export(spark, source_dir), k=k)


def numeric_histograms_job(spark: SparkSession, source_dir: str, bins: int = 30) -> DataFrame:
    return profiling.numeric_histograms(typed_export(spark, source_dir), NUMERIC_EXPORT_COLUMNS, bins)


def box_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.box_stats(typed_export(spark, source_dir), NUMERIC_EXPORT_COLUMNS)


def export_profile(raw: DataFrame, typed: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every profile table of the raw export, keyed by name.

    ``typed`` is the export after cleaning steps 2 to 4; pass a persisted
    copy when the sections are computed one after another.
    """
    raw = raw.select(*EXPORT_COLUMNS)
    typed = cleaning.type_export(raw) if typed is None else typed
    return {
        "preview": profiling.preview(raw, ["delivery_trip_uuid"]),
        "table_info": profiling.table_info(raw),
        "describe_categorical": profiling.describe_categorical(raw),
        "distinct_values": profiling.distinct_values(raw, DIMENSION_COLUMNS),
        "duplicate_count": profiling.duplicate_count(raw),
        "sentinel_counts": profiling.sentinel_counts(raw),
        "sentinel_rows": profiling.sentinel_rows(raw),
        "describe_numeric": profiling.describe_numeric(typed, NUMERIC_EXPORT_COLUMNS),
        "top_values": profiling.top_values(typed),
        "numeric_histograms": profiling.numeric_histograms(typed, NUMERIC_EXPORT_COLUMNS),
        "box_stats": profiling.box_stats(typed, NUMERIC_EXPORT_COLUMNS),
    }


def export_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole profile, written as one Parquet table per section; returns the section index.

    The returned table lists each section with its row count and path.
    """
    out = work_dir(spark, "profile")
    raw = read_table(spark, source_dir, "delivery_export")
    typed = cleaning.type_export(raw.select(*EXPORT_COLUMNS)).persist()
    try:
        rows = []
        for name, df in export_profile(raw, typed).items():
            path = f"{out}/{name}.parquet"
            sink_parquet(df, path)
            rows.append((name, spark.read.parquet(path).count(), path))
    finally:
        typed.unpersist()
    return spark.createDataFrame(rows, "section string, rows bigint, path string")
