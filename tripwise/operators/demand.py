"""Demand pressure: what was going on around a delivery shortly before it was requested."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions.columns import minutes_between

REQUEST = "eater_request_timestamp_local"
WEEK_HOURS = 168
#: Weeks of shared experience that a territory's own counts are weighed against.
PRIOR_WEEKS = 4.0


def _slot(at: Column, minutes: int) -> Column:
    """Number of the stretch of so many minutes that holds a moment."""
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(minutes_between(origin, at) / F.lit(float(minutes)))


def demand_pressure(deliveries: DataFrame, minutes: int = 60) -> DataFrame:
    """Orders and distinct couriers of a delivery's territory in the minutes before its request.

    Time is cut into slots as long as the window, and each slot also gets the
    rows of the slot before it.  A window then lies in one slot, so a busy
    territory spreads over as many tasks as it has slots.  Within a slot both
    numbers are running totals of changes: an order counts from its request
    until it leaves the window, a courier until then or until that courier's
    next order, which takes over.  So each courier counts once without any
    window holding a set of them.

    One row per delivery, repeats kept.  Deliveries requested at the same
    instant don't count each other.  Both numbers are null without a territory
    or request time.
    """
    wanted = deliveries.select("delivery_trip_uuid", "territory", REQUEST)
    moments = deliveries.filter(F.col("territory").isNotNull() & F.col(REQUEST).isNotNull()) \
        .groupBy("territory", F.col(REQUEST).alias("at"), "driver_uuid").agg(F.count("*").alias("orders"))
    own = _slot(F.col("at"), minutes)
    spread = moments.withColumn("slot", F.explode(F.array(own, own + 1)))
    leaves = F.col("at") + F.expr(f"INTERVAL '{minutes}' MINUTE")
    next_order = F.lead("at").over(Window.partitionBy("territory", "slot", "driver_uuid").orderBy("at"))
    courier = F.col("driver_uuid").isNotNull().cast("long")
    timed = spread.withColumn("replaced", F.least(next_order, leaves))
    change = F.array(
        F.struct("at", "orders", courier.alias("couriers")),
        F.struct(leaves.alias("at"), (-F.col("orders")).alias("orders"), F.lit(0).cast("long").alias("couriers")),
        F.struct(F.col("replaced").alias("at"), F.lit(0).cast("long").alias("orders"), (-courier).alias("couriers")),
    )
    changes = timed.select("territory", "slot", F.inline(change)).groupBy("territory", "slot", "at").agg(
        F.sum("orders").alias("orders"), F.sum("couriers").alias("couriers"))
    before = Window.partitionBy("territory", "slot").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    pressure = changes.select(
        F.col("territory").alias("__territory"), "slot", F.col("at").alias("__at"),
        F.coalesce(F.sum("orders").over(before), F.lit(0)).alias("number_of_orders"),
        F.coalesce(F.sum("couriers").over(before), F.lit(0)).alias("number_of_couriers"),
    ).filter(F.col("slot") == _slot(F.col("__at"), minutes)).drop("slot")
    return wanted.join(pressure, (F.col("territory") == F.col("__territory")) & (F.col(REQUEST) == F.col("__at")), "left") \
        .select("delivery_trip_uuid", REQUEST, "number_of_orders", "number_of_couriers")


def demand_forecast(deliveries: DataFrame, week: dt.date, history_weeks: int = 8) -> DataFrame:
    """Expected orders of every territory in each hour of the seven days from ``week``, beside the actual ones.

    An hour's forecast is the mean of the same hour in the weeks before, drawn
    towards what the territory's level and the daily rhythm of all territories
    suggest; a quiet hour or a new territory thus leans on the others.  Only
    requests before the week count, at most ``history_weeks`` back.

    168 rows per territory with a request before the week; rows without a
    territory or request time are left out.
    """
    start = F.lit(f"{week:%Y-%m-%d} 00:00:00").cast("timestamp_ntz")
    known = deliveries.filter(F.col("territory").isNotNull() & F.col(REQUEST).isNotNull())
    # Hours are numbered from the week's start; earlier ones are negative.
    hours = known.groupBy("territory", F.floor(minutes_between(start, F.col(REQUEST)) / F.lit(60.0)).alias("hour")) \
        .agg(F.count("*").alias("orders")).filter(F.col("hour") < WEEK_HOURS)
    oldest = -WEEK_HOURS * history_weeks
    past = F.col("hour").between(oldest, -1)
    counts = hours.groupBy("territory", F.pmod("hour", F.lit(WEEK_HOURS)).alias("slot")).agg(
        F.sum(F.when(past, F.col("orders"))).alias("seen"), F.sum(F.when(F.col("hour") >= 0, F.col("orders"))).alias("orders"))
    first = hours.filter(F.col("hour") < 0).groupBy("territory").agg(F.greatest(F.min("hour"), F.lit(oldest)).alias("first"))
    slots = first.select("territory", "first", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(WEEK_HOURS - 1).cast("long"))).alias("slot"))
    own = Window.partitionBy("territory")
    # How often each hour of the week has passed since the territory's first order.
    levels = slots.join(counts, ["territory", "slot"], "left").fillna(0, ["seen", "orders"]) \
        .withColumn("times", F.floor((F.col("slot") - F.col("first")) / F.lit(WEEK_HOURS))) \
        .withColumn("level", F.sum("seen").over(own) / F.sum("times").over(own))
    rhythm = levels.groupBy("slot").agg(F.coalesce(F.try_divide(F.sum("seen"), F.sum(F.col("level") * F.col("times"))), F.lit(1.0)).alias("rhythm"))
    shared = F.col("level") * F.col("rhythm")
    return levels.join(F.broadcast(rhythm), "slot").select(
        "territory",
        (start + F.make_dt_interval(hours=F.col("slot").cast("int"))).alias("hour_start"),
        "orders",
        ((F.col("seen") + PRIOR_WEEKS * shared) / (F.col("times") + PRIOR_WEEKS)).alias("forecast"),
    )
