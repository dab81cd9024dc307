"""Writers: CSV and Parquet files, and the week-partitioned weekly table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripwise.operators.weekly import WEEKLY_COLUMNS, WEEKLY_DDL
from tripwise.sources.readers import path_exists


def sink_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with a header; microseconds and spaces are kept."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def sink_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_weekly_table(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the 16-column weekly table, partitioned by week, if it does not exist.

    With a location, partitions already written there (by an earlier
    session) are registered again.
    """
    existed = spark.catalog.tableExists(name)
    had_files = bool(location) and path_exists(spark, location)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({WEEKLY_DDL}) USING parquet "
        f"PARTITIONED BY (week_start_date){where}"
    )
    if not existed and had_files:
        spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")


def overwrite_week(spark: SparkSession, weekly: DataFrame, name: str, week_start: dt.date) -> None:
    """Replace one week partition with the given rows, even when they are none.

    A static partition spec clears the partition for an empty result too,
    which a dynamic overwrite would not; other weeks stay untouched.
    """
    view = f"__weekly_rows_{week_start:%Y%m%d}"
    weekly.select(*[c for c in WEEKLY_COLUMNS if c != "week_start_date"]).createOrReplaceTempView(view)
    # A static partition spec replaces exactly this week.
    cols = ", ".join(c for c in WEEKLY_COLUMNS if c != "week_start_date")
    spark.sql(
        f"INSERT OVERWRITE TABLE {_quote(name)} PARTITION (week_start_date = DATE'{week_start:%Y-%m-%d}') "
        f"SELECT {cols} FROM {view}"
    )
    spark.catalog.dropTempView(view)


def clear_week(spark: SparkSession, name: str, week_start: dt.date) -> None:
    """Empty one week partition (a static overwrite with no rows)."""
    empty = spark.createDataFrame([], WEEKLY_DDL).drop("week_start_date")
    overwrite_week(spark, empty, name, week_start)


def append_rows(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Append by column name rather than position."""
    view = "__append_rows"
    df.createOrReplaceTempView(view)
    spark.sql(f"INSERT INTO {_quote(name)} BY NAME SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
