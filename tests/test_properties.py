"""Property tests on generated rows: partition independence, histogram totals, parsing rules."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripwise.functions.bins import histogram_by_key
from tripwise.functions.quantiles import exact_quantiles
from tripwise.operators import cleaning, profiling

values = st.lists(
    st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)),
    min_size=1, max_size=60,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values, st.integers(min_value=1, max_value=7))
def test_histogram_counts_add_up_whatever_the_partitioning(spark, xs, parts):
    df = spark.createDataFrame([(x,) for x in xs], "v double").repartition(parts)
    vals = df.select(F.lit("v").alias("column_name"), F.col("v").alias("value"))
    bounds = vals.filter("value IS NOT NULL").groupBy("column_name").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"))
    hist = histogram_by_key(vals, bounds, 30).collect()
    present = [x for x in xs if x is not None]
    assert sum(r["rows"] for r in hist) == len(present)
    if present:
        assert len(hist) == 30
        assert hist and min(r["bin_low"] for r in hist) <= min(present)


@SETTINGS
@given(values, st.integers(min_value=1, max_value=7))
def test_quantiles_match_sorted_list(spark, xs, parts):
    df = spark.createDataFrame([(x,) for x in xs], "v double").repartition(parts)
    got = exact_quantiles(df, ["v"], [0.0, 0.3, 0.99, 1.0])["v"]["values"]
    present = sorted(x for x in xs if x is not None)
    if not present:
        assert got is None
        return
    n = len(present)
    for q, g in zip([0.0, 0.3, 0.99, 1.0], got):
        pos = (n - 1) * q
        lo = math.floor(pos)
        hi = min(lo + 1, n - 1)
        want = present[lo] + (present[hi] - present[lo]) * (pos - lo)
        assert math.isclose(g, want, rel_tol=1e-9, abs_tol=1e-9)


texts = st.text(alphabet="0123456789.,+-eE aN\\", max_size=8)


@SETTINGS
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=30))
def test_decimal_parsing_accepts_exactly_plain_decimals(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "t string")
    got = [r[0] for r in df.select(cleaning.parse_decimal(F.col("t"))).collect()]
    plain = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")
    for x, g in zip(xs, got):
        if x is not None and plain.fullmatch(x):
            assert g is not None and math.isclose(g, float(x), rel_tol=1e-12)
        else:
            assert g is None


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["x", "y"])), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=5))
def test_duplicate_count_is_rows_minus_distinct(spark, rows, parts):
    df = spark.createDataFrame(rows, "p string, q string").repartition(parts)
    out = profiling.duplicate_count(df).first()
    assert out["total_rows"] == len(rows)
    assert out["duplicate_rows"] == len(rows) - len(set(rows))
