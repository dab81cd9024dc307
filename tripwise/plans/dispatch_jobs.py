"""Jobs on dispatch quality over a folder of delivery tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.operators import dispatch
from tripwise.sources.tables import read_table, warehouse_tables


def estimate_accuracy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = warehouse_tables(spark, source_dir)
    return dispatch.estimate_accuracy(t.dispatch_plans, t.trip_records, t.dim_city, t.city_strategy)


def dispatch_attempts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dispatch.dispatch_attempts(read_table(spark, source_dir, "dispatch_plans"), read_table(spark, source_dir, "trip_records"))


def atd_outlier_diagnosis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    export = read_table(spark, source_dir, "delivery_export")
    return dispatch.atd_outlier_diagnosis(export, read_table(spark, source_dir, "trip_records"), read_table(spark, source_dir, "dispatch_plans"))


def courier_workload_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dispatch.courier_workload(read_table(spark, source_dir, "trip_records"))
