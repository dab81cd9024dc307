"""Quantiles: exact ones in a fixed number of passes, and the accuracy of approximate sketches.

``exact_quantiles`` returns linearly interpolated quantiles at position
(n - 1) * q of the ascending values that are neither null nor NaN.  Rows are
counted per distinct value, the values are dealt out by range, and the parts'
totals tell which part holds each wanted rank.  No task gathers a column, and
a value that repeats any number of times is one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.session import stored

SKETCH_ACCURACY = 10_000


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, dict]:
    """For each column: {'n': count, 'values': [quantile per prob] or None when empty}."""
    if not columns:
        return {}
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns]))
    counts = (
        df.select(cells.alias("cell")).select("cell.*")
        .filter(F.col("value").isNotNull() & ~F.isnan("value"))
        .groupBy("name", "value").agg(F.count(F.lit(1)).alias("rows"))
    )
    dealt = stored(counts.repartitionByRange("name", "value").withColumn("part", F.spark_partition_id()), "value-counts")
    # One row per column and part: as many as the shuffle has partitions.
    parts: dict[str, list[tuple[int, int]]] = {c: [] for c in columns}
    for r in dealt.groupBy("name", "part").agg(F.sum("rows").alias("rows")).orderBy("name", "part").collect():
        parts[r["name"]].append((r["part"], r["rows"]))
    totals = {c: sum(rows for _, rows in parts[c]) for c in columns}
    wanted = []
    for c in columns:
        ranks = {k for q in probs if totals[c] for k in (math.floor((totals[c] - 1) * q), math.ceil((totals[c] - 1) * q))}
        before = 0
        for part, rows in parts[c]:
            wanted += [(c, part, k, k - before) for k in ranks if before <= k < before + rows]
            before += rows
    asked = df.sparkSession.createDataFrame(wanted, "name string, part int, rank long, inner long")
    up_to = F.sum("rows").over(Window.partitionBy("name", "part").orderBy("value"))
    placed = dealt.join(asked.select("name", "part").distinct(), ["name", "part"], "left_semi").withColumn("up_to", up_to)
    holds = (F.col("inner") < F.col("up_to")) & (F.col("inner") >= F.col("up_to") - F.col("rows"))
    found = {(r["name"], r["rank"]): r["value"] for r in placed.join(asked, ["name", "part"]).filter(holds).collect()}

    def quantile(c: str, q: float) -> float:
        position = (totals[c] - 1) * q
        low, high = found[c, math.floor(position)], found[c, math.ceil(position)]
        return low if low == high else low + (high - low) * (position - math.floor(position))

    return {c: {"n": totals[c], "values": [quantile(c, q) for q in probs] if totals[c] else None} for c in columns}


def holds_median(keys: list[str], value: Column, n: Column) -> Column:
    """For rows that count distinct values: whether this one is a middle value of its group.

    The mean of these one or two values is the group's exact median; null values have no place.
    """
    group = Window.partitionBy(*keys)
    weight = F.when(value.isNotNull(), n).otherwise(0)
    up_to, total = F.sum(weight).over(group.orderBy(value)), F.sum(weight).over(group)
    return value.isNotNull() & (up_to * 2 >= total) & ((up_to - weight) * 2 <= total)
