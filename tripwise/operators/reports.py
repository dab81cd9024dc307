"""Dashboard reports: KPIs, trends, distributions, samples and trend lines.

Each report is a small aggregate of the date-filtered processed table.
Group keys that the dashboard shows only when non-null are filtered before
grouping; partial aggregation runs map-side, so a hot territory or day
costs no more than a cold one.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.config import DAY_PART_CODES, SCATTER_MEASURES, WEEKDAY_NAMES
from tripwise.functions.bins import histogram_by_key
from tripwise.functions.columns import as_date, day_start, period_start
from tripwise.functions.quantiles import exact_quantiles
from tripwise.functions.stats import student_t_quantile
from tripwise.session import checkpointed

REQUEST = "eater_request_timestamp_local"


def date_bounds(df: DataFrame) -> DataFrame:
    """First and last calendar date of the local request time."""
    d = F.to_date(F.col(REQUEST))
    return df.agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"))


def date_range_filter(df: DataFrame, start=None, end=None, whole_end_day: bool = False) -> DataFrame:
    """Rows requested between midnight of start and midnight of end, both included.

    Without dates, the bounds default to the first and last request dates
    (two scalars fetched once).  With ``whole_end_day`` the end date is kept
    in full instead of only its first instant.
    """
    if start is None or end is None:
        bounds = date_bounds(df).first()
        start = bounds["first_date"] if start is None else start
        end = bounds["last_date"] if end is None else end
    ts = F.col(REQUEST)
    if start is None or end is None:
        return df.filter(F.lit(False))
    start, end = as_date(start), as_date(end)
    if whole_end_day:
        return df.filter((ts >= day_start(start)) & (ts < day_start(end + dt.timedelta(days=1))))
    return df.filter((ts >= day_start(start)) & (ts <= day_start(end)))


def kpi_summary(df: DataFrame) -> DataFrame:
    """Mean ATD, orders, distinct couriers, percent long deliveries, mean total distance."""
    return df.agg(
        F.avg("ATD").alias("avg_atd"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct(F.col("driver_uuid")).alias("unique_couriers"),
        (F.try_divide(F.sum("long_delivery_flag").cast("double"), F.count(F.lit(1)).cast("double")) * 100).alias(
            "long_delivery_pct"
        ),
        F.avg("total_distance_km").alias("avg_total_distance"),
    ).select(
        "avg_atd",
        F.col("total_orders").cast("bigint"),
        F.col("unique_couriers").cast("bigint"),
        "long_delivery_pct",
        "avg_total_distance",
    )


def atd_trend(df: DataFrame, grain: str) -> DataFrame:
    """Mean ATD per daily, weekly (Monday) or monthly period of the request time."""
    period = period_start(F.col(REQUEST), grain)
    return (
        df.filter(F.col(REQUEST).isNotNull())
        .groupBy(period.alias("period"))
        .agg(F.avg("ATD").alias("mean_atd"), F.count(F.lit(1)).alias("orders"))
    )


def atd_trend_weekly(df: DataFrame) -> DataFrame:
    return atd_trend(df, "weekly").select("period", "mean_atd")


def atd_trend_daily(df: DataFrame) -> DataFrame:
    return atd_trend(df, "daily").select("period", "mean_atd")


def atd_trend_monthly(df: DataFrame) -> DataFrame:
    return atd_trend(df, "monthly").select("period", "mean_atd", F.col("orders").cast("bigint"))


def atd_trend_by_category(df: DataFrame, category: str | list[str], grain: str = "weekly") -> DataFrame:
    """Mean ATD per period and non-null value of one or several category columns, in one pass."""
    allowed = ("territory", "courier_flow", "geo_archetype", "merchant_surface")
    chosen = [category] if isinstance(category, str) else category
    if not set(chosen) <= set(allowed):
        raise ValueError(f"category must be one of {allowed}")
    values = F.array(*[F.struct(F.lit(c).alias("category_name"), F.col(c).alias("category_value")) for c in chosen])
    return (
        df.filter(F.col(REQUEST).isNotNull())
        .select(F.inline(values), period_start(F.col(REQUEST), grain).alias("period"), "ATD")
        .filter(F.col("category_value").isNotNull())
        .groupBy("category_name", "category_value", "period")
        .agg(F.avg("ATD").alias("mean_atd"))
    )


def atd_range_bounds(df: DataFrame, hi_q: float = 0.99) -> tuple[float | None, float | None]:
    """Minimum and the interpolated hi_q quantile of non-null ATD."""
    q = exact_quantiles(df, ["ATD"], [0.0, hi_q])["ATD"]["values"]
    return (None, None) if q is None else (q[0], q[1])


def atd_range_filter(df: DataFrame, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Rows whose ATD lies in [lo, hi]; by default from the minimum to the 99th percentile."""
    if lo is None or hi is None:
        d_lo, d_hi = atd_range_bounds(df)
        lo = d_lo if lo is None else lo
        hi = d_hi if hi is None else hi
    if lo is None or hi is None:
        return df.filter(F.lit(False)).withColumns({"lo": F.lit(None).cast("double"), "hi": F.lit(None).cast("double")})
    return df.filter(F.col("ATD").between(F.lit(lo), F.lit(hi))).withColumns(
        {"lo": F.lit(float(lo)), "hi": F.lit(float(hi))}
    )


def atd_histogram(ranged: DataFrame, lo: float, hi: float, bins: int = 50) -> DataFrame:
    """Bins of equal width over [lo, hi]; hi falls in the last bin; empty bins kept."""
    spark = ranged.sparkSession
    values = ranged.select(F.lit("ATD").alias("column_name"), F.col("ATD").cast("double").alias("value"))
    bounds = spark.createDataFrame([("ATD", float(lo), float(hi))], "column_name string, lo double, hi double")
    return histogram_by_key(values, bounds, bins).drop("column_name")


def scatter_sample(df: DataFrame, measures: list[str] = SCATTER_MEASURES, n: int = 5000, seed: int = 42) -> DataFrame:
    """Up to n (x, ATD) rows per measure, drawn uniformly without replacement for a seed.

    Every (measure, row) pair gets a seeded 64-bit hash, and the sample is
    the n pairs with the smallest hashes per measure.  Rather than sorting
    a whole measure in one task, each measure keeps only the pairs whose
    hash, read as a fraction of its range, lies below a cutoff expected to
    pass about 2n + 100 of them; since the cutoff keeps a prefix of the
    hash order, the n smallest are exact whenever at least n pass, and a
    cutoff that passes too few is doubled and tried again.
    """
    pairs = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(x).alias("x_name"), F.col(x).cast("double").alias("x")) for x in measures
        ])).alias("p"),
        "delivery_trip_uuid",
        F.col("ATD").cast("double").alias("ATD"),
    ).select("p.x_name", "delivery_trip_uuid", "p.x", "ATD").filter(F.col("x").isNotNull() & F.col("ATD").isNotNull())
    # Copies of a row are numbered, so that each is drawn on its own.
    copies = pairs.groupBy(*pairs.columns).agg(F.count(F.lit(1)).alias("__copies"))
    pairs = copies.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies")))).drop("__copies")
    key = F.xxhash64(F.lit(seed), F.col("x_name"), F.col("delivery_trip_uuid"), F.col("x"), F.col("ATD"), F.col("__copy"))
    pairs = pairs.withColumn("__key", key).withColumn("__u", F.col("__key") / F.lit(2.0 ** 64) + F.lit(0.5))
    totals = {r["x_name"]: r["count"] for r in pairs.groupBy("x_name").count().collect()}
    cutoff = {m: min(1.0, (2 * n + 100) / c) for m, c in totals.items()}
    while True:
        cond = F.lit(False)
        for m, f in cutoff.items():
            cond = cond | ((F.col("x_name") == F.lit(m)) & (F.col("__u") < F.lit(f)))
        candidates = checkpointed(pairs.filter(cond))
        kept = {r["x_name"]: r["count"] for r in candidates.groupBy("x_name").count().collect()}
        short = [m for m, c in totals.items() if kept.get(m, 0) < min(n, c) and cutoff[m] < 1.0]
        if not short:
            break
        for m in short:
            cutoff[m] = min(1.0, cutoff[m] * 2)
    w = Window.partitionBy("x_name").orderBy("__key", "delivery_trip_uuid", "x", "ATD", "__copy")
    return (
        candidates.withColumn("__rank", F.row_number().over(w))
        .filter(F.col("__rank") <= n)
        .select("x_name", "delivery_trip_uuid", "x", "ATD")
    )


def atd_trendline(df: DataFrame, measures: list[str] = SCATTER_MEASURES, level: float = 0.95) -> DataFrame:
    """Least-squares line of ATD on each measure, with the half-width of the band at the mean.

    Sums of squares come from one aggregation; the Student t quantile is
    evaluated for each measure's n on the small result.
    """
    spark = df.sparkSession
    aggs = []
    for i, x in enumerate(measures):
        xv, yv = F.col(x).cast("double"), F.col("ATD").cast("double")
        aggs += [
            F.regr_count(yv, xv).alias(f"n{i}"),
            F.regr_slope(yv, xv).alias(f"b{i}"),
            F.regr_intercept(yv, xv).alias(f"a{i}"),
            F.regr_sxx(yv, xv).alias(f"sxx{i}"),
            F.regr_syy(yv, xv).alias(f"syy{i}"),
            F.regr_sxy(yv, xv).alias(f"sxy{i}"),
        ]
    row = df.agg(*aggs).first()
    out = []
    for i, x in enumerate(measures):
        n = int(row[f"n{i}"] or 0)
        sxx, syy, sxy = row[f"sxx{i}"], row[f"syy{i}"], row[f"sxy{i}"]
        slope = row[f"b{i}"] if sxx else None
        intercept = row[f"a{i}"] if sxx else None
        band = None
        if n >= 3 and sxx is not None:
            sse = syy - (sxy * sxy / sxx if sxx else 0.0)
            s = math.sqrt(max(sse, 0.0) / (n - 2))
            band = student_t_quantile(0.5 + level / 2, n - 2) * s * math.sqrt(1.0 / n)
        out.append((x, n, slope, intercept, band))
    return spark.createDataFrame(
        out, "x_name string, n bigint, slope double, intercept double, band_half_width double"
    )


def _mean_by(df: DataFrame, key: str) -> DataFrame:
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.avg("ATD").alias("mean_atd"))


def atd_by_hour(df: DataFrame) -> DataFrame:
    return _mean_by(df, "order_hour").select(F.col("order_hour").cast("int"), "mean_atd")


def atd_by_weekday(df: DataFrame) -> DataFrame:
    """Seven rows, Monday 0 to Sunday 6, null mean where a weekday has no rows."""
    spark = df.sparkSession
    days = spark.createDataFrame(list(enumerate(WEEKDAY_NAMES)), "order_dayofweek int, day_name string")
    means = _mean_by(df, "order_dayofweek")
    return days.join(F.broadcast(means), "order_dayofweek", "left").select(
        F.col("order_dayofweek").cast("int"), "day_name", "mean_atd"
    )


def atd_by_time_of_day(df: DataFrame) -> DataFrame:
    """Four rows, one per day part, null mean where a part has no rows."""
    spark = df.sparkSession
    parts = spark.createDataFrame([(p,) for p in sorted(DAY_PART_CODES)], "order_time_of_day string")
    means = _mean_by(df, "order_time_of_day")
    return parts.join(F.broadcast(means), "order_time_of_day", "left").select("order_time_of_day", "mean_atd")


def atd_by_peak(df: DataFrame) -> DataFrame:
    return _mean_by(df, "is_peak_hour").select(F.col("is_peak_hour").cast("int"), "mean_atd")


def atd_by_weekend(df: DataFrame) -> DataFrame:
    return _mean_by(df, "order_weekend").select(F.col("order_weekend").cast("int"), "mean_atd")


def _with_periods(df: DataFrame, grain: str | list[str]) -> DataFrame:
    """Each row with a request time once per grain, with that ``grain`` and its ``period``."""
    grains = [grain] if isinstance(grain, str) else grain
    periods = [F.struct(F.lit(g).alias("grain"), period_start(F.col(REQUEST), g).alias("period")) for g in grains]
    return df.filter(F.col(REQUEST).isNotNull()).select("*", F.inline(F.array(*periods)))


def volume_by_period(df: DataFrame, grain: str | list[str]) -> DataFrame:
    """Orders and distinct non-null couriers per period of one or several grains, in one pass."""
    return (
        _with_periods(df, grain)
        .groupBy("grain", "period")
        .agg(F.count(F.lit(1)).alias("number_of_orders"), F.count_distinct("driver_uuid").alias("number_of_couriers"))
        .select("grain", "period", F.col("number_of_orders").cast("bigint"),
                F.col("number_of_couriers").cast("bigint"))
    )


def late_order_counts(df: DataFrame, grain: str | list[str], late=None) -> DataFrame:
    """Late and on-time orders per period; late defaults to the long-delivery flag."""
    late = (F.col("long_delivery_flag") == 1) if late is None else late
    return (
        _with_periods(df, grain)
        .groupBy("grain", "period")
        .agg(F.count_if(late).alias("late"), F.count(F.lit(1)).alias("orders"))
        .select(
            "grain", "period",
            F.col("late").cast("bigint").alias("number_of_late_orders"),
            (F.col("orders") - F.col("late")).cast("bigint").alias("number_of_on_time_orders"),
        )
    )


def standardize(df: DataFrame, cols: list[str], id_col: str = "delivery_trip_uuid") -> DataFrame:
    """z = (value - mean) / sample std per column over the whole input; null when std is 0 or null."""
    stats = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}"))]).first()
    out = []
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if m is None or s is None or s == 0 or math.isnan(s):
            out.append(F.lit(None).cast("double").alias(f"z_{c}"))
        else:
            out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(f"z_{c}"))
    return df.select(id_col, *out)


def atd_by_weekday_hour(df: DataFrame) -> DataFrame:
    """Orders and mean ATD per (weekday, hour) of the request: the dashboard's heat map."""
    return (
        df.filter(F.col("order_dayofweek").isNotNull() & F.col("order_hour").isNotNull())
        .groupBy("order_dayofweek", "order_hour")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), F.avg("ATD").alias("mean_atd"))
        .select(F.col("order_dayofweek").cast("int"), F.col("order_hour").cast("int"), "orders", "mean_atd")
    )


def atd_service_levels(df: DataFrame, thresholds: tuple[int, ...] = (45, 60)) -> DataFrame:
    """Per territory and request week: orders with a delivery time, and the share above each threshold.

    A null territory is its own group; rows without ATD do not count.
    """
    timed = df.filter(F.col("ATD").isNotNull() & F.col(REQUEST).isNotNull())
    aggs = [F.count(F.lit(1)).cast("bigint").alias("timed_orders")]
    aggs += [F.avg(F.when(F.col("ATD") > t, 1.0).otherwise(0.0)).alias(f"share_over_{t}") for t in thresholds]
    return timed.groupBy("territory", period_start(F.col(REQUEST), "weekly").alias("week")).agg(*aggs)


KPI_ITEMS = ["avg_atd", "total_orders", "unique_couriers", "long_delivery_pct", "avg_total_distance"]


def selection_panels(df: DataFrame, category: str, grain: str = "daily") -> DataFrame:
    """The grouped panels of the dashboard in one pass: ``panel``, ``item``, ``period`` and ``value``.

    Every delivery counts once in each panel that it belongs to, and all panels
    are one group-by.  Only the headline figures look at couriers, so that the
    distinct count moves each courier once.  Items that a panel always shows
    are there with a null value (0 for counts) even if no delivery has them.
    """
    if category not in ("territory", "courier_flow", "geo_archetype", "merchant_surface"):
        raise ValueError(f"unknown category {category!r}")
    none = {"item": F.lit(None).cast("string"), "period": F.lit(None).cast("date"), "x": F.lit(None).cast("double"), "courier": F.lit(None).cast("string")}

    def entry(panel: str, **columns) -> F.Column:
        return F.struct(F.lit(panel).alias("panel"), *[c.alias(name) for name, c in (none | columns).items()])

    period = period_start(F.col(REQUEST), grain)
    grouped = {"hour": "order_hour", "weekday": "order_dayofweek", "time_of_day": "order_time_of_day", "peak": "is_peak_hour", "weekend": "order_weekend"}
    entries = [
        entry("kpi", courier=F.col("driver_uuid")),
        entry("trend", item=F.lit("all"), period=period),
        entry("category_trend", item=F.col(category), period=period),
        *[entry(panel, item=F.col(key).cast("string")) for panel, key in grouped.items()],
        *[entry("slope", item=F.lit(x), x=F.col(x).cast("double")) for x in SCATTER_MEASURES],
    ]
    cells = df.select(F.inline(F.array(*entries)), "ATD", "long_delivery_flag", "total_distance_km")
    shown = cells.filter((F.col("panel") == "kpi") | F.col("item").isNotNull() & (~F.col("panel").isin("trend", "category_trend") | F.col("period").isNotNull()))
    orders = F.count(F.lit(1))
    totals = shown.groupBy("panel", "item", "period").agg(
        F.avg("ATD").alias("mean"), orders.cast("double").alias("orders"), F.count_distinct("courier").cast("double").alias("couriers"),
        (F.sum("long_delivery_flag").cast("double") / orders * 100).alias("long"), F.avg("total_distance_km").alias("distance"),
        F.when(F.regr_sxx("ATD", "x") > 0, F.regr_slope("ATD", "x")).alias("slope"),
    )
    kpis = [F.struct(F.lit(item).alias("item"), F.col(c).alias("value")) for item, c in zip(KPI_ITEMS, ["mean", "orders", "couriers", "long", "distance"])]
    single = F.struct("item", F.when(F.col("panel") == "slope", F.col("slope")).otherwise(F.col("mean")).alias("value"))
    values = totals.select("panel", "period", F.inline(F.when(F.col("panel") == "kpi", F.array(*kpis)).otherwise(F.array(single))))
    always = [("kpi", i, 0.0 if i in ("total_orders", "unique_couriers") else None) for i in KPI_ITEMS]
    always += [("weekday", str(k), None) for k in range(7)] + [("time_of_day", part, None) for part in DAY_PART_CODES] + [("slope", x, None) for x in SCATTER_MEASURES]
    shape = df.sparkSession.createDataFrame(always, "panel string, item string, value double").withColumn("period", F.lit(None).cast("date"))
    return values.unionByName(shape).groupBy("panel", "item", "period").agg(F.max("value").alias("value"))
