"""Load the delivery tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<table>.parquet`` in the source
folder.  Loading is lazy: Catalyst prunes columns and pushes filters into
the scans of whatever query uses them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FACT_TABLES = ("dispatch_plans", "trip_records", "delivery_export")
DIMENSION_TABLES = ("dim_city", "city_strategy", "weather_rain", "weather_temp")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of the source folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class WarehouseTables:
    """The four inputs of the weekly load."""

    dispatch_plans: DataFrame
    trip_records: DataFrame
    dim_city: DataFrame
    city_strategy: DataFrame


@dataclass(frozen=True)
class ExportTables:
    """The raw export and the two monthly weather tables."""

    delivery_export: DataFrame
    weather_rain: DataFrame
    weather_temp: DataFrame


def warehouse_tables(spark: SparkSession, source_dir: str) -> WarehouseTables:
    return WarehouseTables(
        dispatch_plans=read_table(spark, source_dir, "dispatch_plans"),
        trip_records=read_table(spark, source_dir, "trip_records"),
        dim_city=read_table(spark, source_dir, "dim_city"),
        city_strategy=read_table(spark, source_dir, "city_strategy"),
    )


def export_tables(spark: SparkSession, source_dir: str) -> ExportTables:
    return ExportTables(
        delivery_export=read_table(spark, source_dir, "delivery_export"),
        weather_rain=read_table(spark, source_dir, "weather_rain"),
        weather_temp=read_table(spark, source_dir, "weather_temp"),
    )
