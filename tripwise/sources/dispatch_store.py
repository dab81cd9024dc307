"""Completed dispatches kept by job id, so that loads of single weeks need not shuffle the whole history.

The store is a table partitioned by landing date and bucketed by job id.  A
day's messages are shuffled once, when they are stored; a join on the job id
then reads each bucket where it lies and moves the other side only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.sources.readers import path_exists

STORE_DDL = """
    jobuuid STRING, cityid BIGINT, pickupdistance DOUBLE, traveldistance DOUBLE,
    delivery_status STRING, isfinalplan BOOLEAN, datestr STRING
"""
STORE_COLUMNS = ["jobuuid", "cityid", "pickupdistance", "traveldistance", "delivery_status", "isfinalplan", "datestr"]


def create_dispatch_store(spark: SparkSession, name: str, location: str, buckets: int | None = None) -> None:
    """Create the store if absent, or find the days again that an earlier session wrote to its location.

    By default it has as many buckets as a shuffle has partitions; with fewer,
    Spark would shuffle the stored side again to use all its tasks.  The
    number can't change later, so choose it for the size the history will have.
    """
    if spark.catalog.tableExists(name):
        return
    had_files = path_exists(spark, location)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(
        f"CREATE TABLE {name} ({STORE_DDL}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
        f"PARTITIONED BY (datestr) CLUSTERED BY (jobuuid) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    if had_files:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def stored_days(spark: SparkSession, name: str) -> list[str]:
    """Landing dates that the store holds, read from the catalog alone."""
    return sorted(r[0].removeprefix("datestr=") for r in spark.sql(f"SHOW PARTITIONS {name}").collect())


def store_landed_days(spark: SparkSession, dispatch_plans: DataFrame, name: str, landed: Column) -> None:
    """Add the completed final plans of all days that ``landed`` selects and the store lacks.

    A day is taken as complete once it is stored.  A day's files appear
    together, so a call that stopped half-way is finished by the next one.
    """
    new = dispatch_plans.filter(landed & ~F.col("datestr").isin(stored_days(spark, name)))
    finals = new.filter((F.col("isfinalplan") == F.lit(True)) & (F.col("delivery_status") == F.lit("completed")))
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {name}").filter("col_name = 'Num Buckets'").first()["data_type"])
    finals.select(*STORE_COLUMNS).repartition(buckets, "jobuuid").write.mode("overwrite").insertInto(name)
