"""Streaming jobs: weekly trip rows, cleaned deliveries, running daily ATD."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.config import DEFAULT_COUNTRY
from tripwise.operators.cleaning import EXPORT_SCHEMA, clean_deliveries
from tripwise.operators.weekly import WEEKLY_COLUMNS, city_info, completed_dispatches, trip_details, _weekly_select
from tripwise.functions.columns import monday_of
from tripwise.session import work_dir
from tripwise.sources.readers import is_file, path_exists
from tripwise.sources.tables import read_table


def _file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over a table folder.

    When the table is a single file, its folder is watched for files of
    the same name pattern (later drops such as ``name-0002.parquet``).
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        stem = name[: -len(".parquet")] if name.endswith(".parquet") else name
        return reader.option("pathGlobFilter", f"{stem}*.parquet").parquet(folder)
    return reader.parquet(path)


def _run_available(query_writer) -> None:
    """Process everything available now, then stop (the restartable batch-style trigger)."""
    query = query_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- weekly trip rows ----------------------------------------------------------------


def weekly_rows_stream(plans_stream: DataFrame, trip_records: DataFrame, dim_city: DataFrame,
                       city_strategy: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Stream-static joins of dispatch messages to trips and cities, labelled by offer Monday."""
    jobs = completed_dispatches(plans_stream)
    trips = trip_details(trip_records).filter(F.col("restaurant_offered_timestamp_utc").isNotNull())
    cities = city_info(dim_city, city_strategy, country)
    joined = (
        jobs.join(trips, jobs["jobuuid"] == trips["delivery_trip_uuid"], "inner")
        .join(cities, F.col("cityid") == F.col("city_id"), "inner")
    )
    return _weekly_select(joined, monday_of(F.col("restaurant_offered_timestamp_utc")))


def streaming_weekly_metrics(spark: SparkSession, plans_path: str, trip_records: DataFrame, dim_city: DataFrame,
                             city_strategy: DataFrame, sink: str, checkpoint: str, schema,
                             max_files: int | None = None) -> DataFrame:
    """Append weekly rows of newly arrived dispatch messages to a week-partitioned table."""
    stream = _file_stream(spark, plans_path, schema, max_files)
    rows = weekly_rows_stream(stream, trip_records, dim_city, city_strategy)
    _run_available(
        rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        .partitionBy("week_start_date").outputMode("append")
    )
    return spark.read.schema(rows.schema).parquet(sink).select(*WEEKLY_COLUMNS)


def streaming_weekly_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    out = work_dir(spark, "weekly-stream")
    base = source_dir.rstrip("/")
    plans_schema = read_table(spark, source_dir, "dispatch_plans").schema
    return streaming_weekly_metrics(
        spark, f"{base}/dispatch_plans.parquet", read_table(spark, source_dir, "trip_records"),
        read_table(spark, source_dir, "dim_city"), read_table(spark, source_dir, "city_strategy"),
        f"{out}/table", f"{out}/checkpoint", plans_schema,
    )


# --- cleaned deliveries --------------------------------------------------------------


def streaming_clean_deliveries(spark: SparkSession, export_path: str, sink: str, checkpoint: str,
                               max_files: int | None = None) -> DataFrame:
    """Clean export files as they arrive and append the typed rows; cleaning is row-local, so stateless."""
    stream = _file_stream(spark, export_path, EXPORT_SCHEMA, max_files)
    rows = clean_deliveries(stream)
    _run_available(
        rows.writeStream.format("parquet").option("path", sink)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    return spark.read.schema(rows.schema).parquet(sink)


def streaming_clean_deliveries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    out = work_dir(spark, "clean-stream")
    return streaming_clean_deliveries(spark, f"{source_dir.rstrip('/')}/delivery_export.parquet",
                                      f"{out}/interim", f"{out}/checkpoint")


# --- running daily ATD per territory ----------------------------------------------------

COURIER_DAY = ["territory", "period", "driver_uuid"]
COURIER_DAY_DDL = "territory string, driver_uuid string, orders long, atd_sum double, atd_n long, batch_id long, period date"


def newest_days(totals: DataFrame) -> DataFrame:
    """Of each day, the rows that the latest batch wrote."""
    newest = totals.groupBy(F.col("period").alias("day")).agg(F.max("batch_id").alias("newest"))
    return totals.join(newest, F.col("period").eqNullSafe(F.col("day")) & (F.col("batch_id") == F.col("newest")), "left_semi")


def add_daily_totals(deliveries: DataFrame, batch_id: int, table: str) -> None:
    """Add a batch of cleaned deliveries to the totals per territory, day and courier.

    Each day that occurs in the batch is written anew below the batch's own
    folder, from the totals of earlier batches; all other days stay as they
    are.  A replayed batch replaces its folder, so nothing counts twice.
    """
    spark = deliveries.sparkSession
    new = deliveries.groupBy("territory", F.to_date("eater_request_timestamp_local").alias("period"), "driver_uuid").agg(
        F.count("*").alias("orders"), F.sum("ATD").alias("atd_sum"), F.count("ATD").alias("atd_n")).persist()
    try:
        merged = new
        if path_exists(spark, table):
            days = new.select(F.col("period").alias("touched")).distinct()
            earlier = newest_days(spark.read.schema(COURIER_DAY_DDL).parquet(table).filter(F.col("batch_id") < batch_id))
            earlier = earlier.join(days, F.col("period").eqNullSafe(F.col("touched")), "left_semi").select(*new.columns)
            merged = new.union(earlier).groupBy(*COURIER_DAY).agg(*[F.sum(c).alias(c) for c in ("orders", "atd_sum", "atd_n")])
        merged.write.mode("overwrite").partitionBy("period").parquet(f"{table}/batch_id={batch_id}")
    finally:
        new.unpersist()


def daily_atd(totals: DataFrame) -> DataFrame:
    """Orders, distinct couriers and mean ATD per territory and request date."""
    return newest_days(totals).groupBy("territory", "period").agg(
        F.sum("orders").alias("orders"), F.count("driver_uuid").alias("couriers"),
        F.try_divide(F.sum("atd_sum"), F.sum("atd_n").cast("double")).alias("mean_atd"))


def streaming_daily_atd(spark: SparkSession, export_path: str, table: str, checkpoint: str,
                        max_files: int | None = None) -> DataFrame:
    """Stream the export into a table of courier days; late rows update their own day."""
    rows = clean_deliveries(_file_stream(spark, export_path, EXPORT_SCHEMA, max_files))
    writer = rows.writeStream.foreachBatch(lambda batch, batch_id: add_daily_totals(batch, batch_id, table))
    _run_available(writer.option("checkpointLocation", checkpoint))
    if not path_exists(spark, table):
        return daily_atd(spark.createDataFrame([], COURIER_DAY_DDL))
    return daily_atd(spark.read.schema(COURIER_DAY_DDL).parquet(table))


def streaming_daily_atd_job(spark: SparkSession, source_dir: str) -> DataFrame:
    out = work_dir(spark, "daily-stream")
    return streaming_daily_atd(spark, f"{source_dir.rstrip('/')}/delivery_export.parquet",
                               f"{out}/courier-days", f"{out}/checkpoint")
