"""Outlier treatment before training: valid labels, percentile clipping, deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.config import WINSORIZED_COLUMNS
from tripwise.functions.quantiles import SKETCH_ACCURACY, exact_quantiles


def valid_atd_filter(df: DataFrame) -> DataFrame:
    """Rows with a non-null delivery time above zero."""
    return df.filter(F.col("ATD").isNotNull() & (F.col("ATD") > 0))


def winsorize_bounds(df: DataFrame, cols: list[str] = WINSORIZED_COLUMNS,
                     lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """(column_name, lower, upper): interpolated quantiles of each present column with values."""
    present = [c for c in cols if c in df.columns]
    q = exact_quantiles(df, present, [lo, hi])
    rows = [(c, *q[c]["values"]) for c in present if q[c]["values"] is not None]
    return df.sparkSession.createDataFrame(rows, "column_name string, lower double, upper double")


def approx_winsorize_bounds(df: DataFrame, cols: list[str] = WINSORIZED_COLUMNS,
                            lo: float = 0.01, hi: float = 0.99, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """(column_name, n, lower, upper) from mergeable quantile sketches; rank error at most n / accuracy."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, F.lit([lo, hi]), accuracy).alias(f"q{i}")]
    stacked = ", ".join(f"'{c}', n{i}, q{i}" for i, c in enumerate(cols))
    return (
        df.agg(*aggs)
        .selectExpr(f"stack({len(cols)}, {stacked}) as (column_name, n, q)")
        .filter(F.col("n") > 0)
        .select("column_name", F.col("n").cast("bigint"),
                F.col("q")[0].cast("double").alias("lower"), F.col("q")[1].cast("double").alias("upper"))
    )


def clip_to_bounds(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Clip each bounded column into [lower, upper]; nulls stay null, other columns untouched.

    The bounds table has one row per column, so it is read to the driver
    as a handful of scalars and inlined as literals.
    """
    limits = {r["column_name"]: (r["lower"], r["upper"]) for r in bounds.collect()}
    out = {}
    for c, (lo, hi) in limits.items():
        if c not in df.columns:
            continue
        v = F.col(c)
        out[c] = F.when(v < F.lit(lo), F.lit(lo)).when(v > F.lit(hi), F.lit(hi)).otherwise(v).cast("double")
    return df.withColumns(out) if out else df


def winsorize(df: DataFrame, cols: list[str] = WINSORIZED_COLUMNS, lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Clip each present column to its own interpolated lo and hi quantiles; nulls stay null."""
    return clip_to_bounds(df, winsorize_bounds(df, cols, lo, hi))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    return df.dropDuplicates()


def prepare_training_rows(df: DataFrame, bounds: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Filter, clip, deduplicate, in that order; returns the rows and the bounds used."""
    valid = valid_atd_filter(df)
    if bounds is None:
        bounds = winsorize_bounds(valid)
    return drop_duplicate_rows(clip_to_bounds(valid, bounds)), bounds
