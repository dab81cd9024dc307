"""Exploratory profile of a table: shape, markers, duplicates, summaries, distributions.

Per-column statistics are computed for all columns in a single aggregation
where possible and then unpivoted, so a wide table costs one scan rather
than one per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.config import MISSING_MARKER
from tripwise.functions.bins import histogram_by_key
from tripwise.functions.quantiles import exact_quantiles

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType)


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _long_format(df: DataFrame, cols: list[str], cast: str | None = None) -> DataFrame:
    """(column_name, value) pairs of the given columns, nulls kept."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), (F.col(c).cast(cast) if cast else F.col(c)).alias("value"))
        for c in cols
    ])).alias("kv")).select("kv.column_name", "kv.value")


def _column_list(spark, cols: list[str]) -> DataFrame:
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(cols)], "position int, column_name string")


def preview(df: DataFrame, order_by: list[str] | None = None, n: int = 5) -> DataFrame:
    """First n rows in a fixed order: the given columns, then every other column; nulls first."""
    order_by = list(order_by or [])
    keys = order_by + [c for c in df.columns if c not in order_by]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)


def table_info(df: DataFrame) -> DataFrame:
    """Per column: position, name, Spark type name, non-null cells, and the table's row count."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    stack = ", ".join(
        f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', c{i}" for i, f in enumerate(fields)
    )
    return counts.selectExpr(
        f"stack({len(fields)}, {stack}) as (position, column_name, data_type, non_null)", "__rows as total_rows"
    ).select(
        F.col("position").cast("int"), "column_name", "data_type",
        F.col("non_null").cast("bigint"), F.col("total_rows").cast("bigint"),
    )


def describe_categorical(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per text column: non-null count, distinct values, most frequent value (ties by code point), its count."""
    cols = cols or text_columns(df)
    counts = (
        _long_format(df, cols).filter(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    summary = counts.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by(F.col("value"), F.struct(-F.col("n"), F.col("value"))).alias("top"),
        F.max("n").alias("freq"),
    )
    return (
        _column_list(df.sparkSession, cols).join(F.broadcast(summary), "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
            "top",
            F.col("freq").cast("bigint").alias("freq"),
        )
    )


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values of each column, null included once."""
    return _long_format(df, cols, "string").distinct()


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows that repeat an earlier identical row (nulls equal), and the row count."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
    )


def sentinel_counts(df: DataFrame, token: str = MISSING_MARKER) -> DataFrame:
    """Cells exactly equal to the marker per text column; columns with none are left out."""
    cols = text_columns(df)
    agg = df.agg(*[F.count_if(F.col(c) == F.lit(token)).alias(f"c{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(cols))
    return (
        agg.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, marker_cells)")
        .select("column_name", F.col("marker_cells").cast("bigint"))
        .filter(F.col("marker_cells") > 0)
    )


def sentinel_rows(df: DataFrame, id_col: str = "delivery_trip_uuid",
                             token: str = MISSING_MARKER) -> DataFrame:
    """Rows in which some cell, read as text, contains the marker.

    share = matching rows / all rows, the same on every row.
    """
    hits = sum(
        (F.when(F.col(c).cast("string").contains(token), 1).otherwise(0) for c in df.columns),
        F.lit(0),
    )
    tagged = df.select(F.col(id_col), hits.cast("int").alias("marker_columns"))
    stats = tagged.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("marker_columns") > 0).alias("hits")).first()
    share = stats["hits"] / stats["total"] if stats["total"] else None
    return tagged.filter(F.col("marker_columns") > 0).withColumn("share", F.lit(share).cast("double"))


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column over its non-null values."""
    spark = df.sparkSession
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs).first()
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    rows = []
    for i, c in enumerate(cols):
        quart = q[c]["values"] or [None, None, None]
        rows.append((c, row[f"n{i}"], row[f"m{i}"], row[f"s{i}"], row[f"lo{i}"], *quart, row[f"hi{i}"]))
    return spark.createDataFrame(
        rows,
        "column_name string, count bigint, mean double, std double, min double, "
        "p25 double, p50 double, p75 double, max double",
    )


def top_values(df: DataFrame, cols: list[str] | None = None, k: int = 10) -> DataFrame:
    """The k most frequent non-null values per text column, ties by code point; rank 1..k.

    The rank filter is a window group limit, so each task keeps only its
    local top k per column before the shuffle.
    """
    cols = cols or text_columns(df)
    counts = (
        _long_format(df, cols).filter(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("column_name", F.col("rank").cast("int"), "value", F.col("rows").cast("bigint"))
    )


def numeric_histograms(df: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max per column, empty bins kept."""
    values = _long_format(df, cols, "double").filter(F.col("value").isNotNull())
    bounds = values.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    return histogram_by_key(values, bounds, bins)


def box_stats(df: DataFrame, cols: list[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest values within whisker * IQR, and the outlier count."""
    spark = df.sparkSession
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    present = [c for c in cols if q[c]["values"] is not None]
    if not present:
        return spark.createDataFrame([], "column_name string, q1 double, median double, q3 double, "
                                         "whisker_low double, whisker_high double, outliers bigint")
    aggs = []
    fences = {}
    for i, c in enumerate(present):
        q1, _, q3 = q[c]["values"]
        iqr = q3 - q1
        lo, hi = q1 - whisker * iqr, q3 + whisker * iqr
        fences[c] = (lo, hi)
        v = F.col(c)
        aggs += [
            F.min(F.when(v >= F.lit(lo), v)).alias(f"wl{i}"),
            F.max(F.when(v <= F.lit(hi), v)).alias(f"wh{i}"),
            F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias(f"o{i}"),
        ]
    row = df.agg(*aggs).first()
    rows = [
        (c, *q[c]["values"], row[f"wl{i}"], row[f"wh{i}"], row[f"o{i}"]) for i, c in enumerate(present)
    ]
    return spark.createDataFrame(
        rows, "column_name string, q1 double, median double, q3 double, "
              "whisker_low double, whisker_high double, outliers bigint",
    )
