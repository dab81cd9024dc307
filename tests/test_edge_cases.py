"""Edge cases of single operators on small hand-built rows (including odd ones)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripwise.functions.columns import iso_week_label
from tripwise.functions.quantiles import exact_quantiles
from tripwise.functions.stats import student_t_quantile
from tripwise.operators import cleaning, features, modeling, outliers, reports
from tripwise.operators.weekly import weekly_delivery_metrics
from tripwise.sources import readers

TS = dt.datetime


def test_week_window_and_iso_label(spark):
    plans = spark.createDataFrame(
        [(f"j{i}", 1, "2025-03-01", 1000.0, 2000.0, 30.0, "completed", True) for i in range(4)],
        "jobuuid string, cityid bigint, datestr string, pickupdistance double, traveldistance double, "
        "estimated_delivery_time double, delivery_status string, isfinalplan boolean",
    )
    offered = [TS(2025, 3, 2, 23, 59, 59), TS(2025, 3, 3), TS(2025, 3, 9, 23, 59, 59), TS(2025, 3, 10)]
    trips = spark.createDataFrame(
        [(f"j{i}", "w", "d", "Motorbike", o, TS(2025, 3, 3, 1, 31, 30, 600000), TS(2025, 3, 3, 1, 30), "g", "POS", 1.0)
         for i, o in enumerate(offered)],
        "delivery_trip_uuid string, workflow_uuid string, driver_uuid string, courier_flow string, "
        "restaurant_offered_timestamp_utc timestamp_ntz, order_final_state_timestamp_local timestamp_ntz, "
        "eater_request_timestamp_local timestamp_ntz, geo_archetype string, merchant_surface string, "
        "total_distance_travelled double",
    )
    cities = spark.createDataFrame([(1, "c", "MX", "m", "MXN", 1, 1.0)],
                                   "city_id bigint, city_name string, country_name string, mega_region string, "
                                   "currency_code string, population_size bigint, average_income double")
    strategy = spark.createDataFrame([], "city_id bigint, region string, territory string, population_size bigint, "
                                         "market_demand string")
    out = weekly_delivery_metrics(plans, trips, cities, strategy, "2025-03-10").collect()
    assert sorted(r["delivery_trip_uuid"] for r in out) == ["j1", "j2"]
    assert {r["week_year"] for r in out} == {"2025-W10"}
    assert all(r["territory"] is None for r in out)
    assert out[0]["atd"] == pytest.approx(1.51)
    iso = spark.range(1).select(iso_week_label(F.lit(dt.date(2024, 12, 30))).alias("w")).first()["w"]
    assert iso == "2025-W01"


def test_cleaning_order_of_steps(spark):
    # Made-up export rows: a marker distance, unparsable text, and a marker inside a word.
    mark = "\\N"
    base = ["t", "R", "T", "MX", "w", "d", "Motorbike", "g", "POS", "2025-04-01 03:00:00", "2025-04-01 03:30:00",
            "2025-04-01 02:50:00", "1.5", "2.5"]
    rows = []
    for i, (col, value) in enumerate([(12, mark), (12, "bad"), (8, "x" + mark + "y"), (12, "1,250"),
                                      (10, "2025-02-30 10:00:00"), (9, "2022-07-01 03:00:00")]):
        r = list(base)
        r[0] = f"t{i}"
        r[col] = value
        rows.append((*r, 40.0))
    raw = spark.createDataFrame(rows, cleaning.EXPORT_SCHEMA)
    out = {r["delivery_trip_uuid"]: r for r in cleaning.clean_deliveries(raw).collect()}
    assert "t0" not in out
    assert out["t1"]["pickup_distance"] is None
    assert out["t2"]["merchant_surface"] is None
    assert out["t3"]["pickup_distance"] is None
    assert out["t4"]["order_final_state_timestamp_local"] is None
    assert out["t1"]["restaurant_offered_timestamp_local"] == TS(2025, 3, 31, 21, 0)
    assert out["t5"]["restaurant_offered_timestamp_local"] == TS(2022, 6, 30, 22, 0)
    rejects = cleaning.cleaning_rejects(raw).collect()
    assert [(r["delivery_trip_uuid"], r["reason"]) for r in rejects] == [("t0", "pickup_distance")]


def test_day_parts_codes_and_peak(spark):
    hours = [5, 6, 11, 12, 17, 18, 21, 22, None]
    df = spark.createDataFrame(
        [(TS(2025, 3, 3, h) if h is not None else None, TS(2025, 3, 3, 1)) for h in hours],
        "eater_request_timestamp_local timestamp_ntz, order_final_state_timestamp_local timestamp_ntz",
    )
    out = features.order_time_features(df).collect()
    assert [r["order_time_of_day"] for r in out] == [
        "night", "morning", "morning", "afternoon", "afternoon", "evening", "evening", "night", None]
    assert [r["order_time_of_day_encoded"] for r in out] == [3, 2, 2, 0, 0, 1, 1, 3, -1]
    assert [r["is_peak_hour"] for r in out] == [0, 0, 0, 1, 0, 1, 1, 0, 0]
    assert out[-1]["order_hour"] is None and out[-1]["order_weekend"] == 0
    assert out[0]["order_dayofweek"] == 0


def test_distance_speed_and_traffic_flags(spark):
    rows = [(1.0, 0.0, 30.0, 0.0), (0.5, 10.0, 30.0, 1.0), (0.5, 10.01, 30.0, 1.0), (0.0, 5.0, 30.0, 1.0),
            (0.0, 4.0, 30.0, 1.0), (0.0, 5.0, 0.0, 1.0), (0.0, 0.99, 41.0, 1.0), (0.0, 1.0, 41.0, 1.0),
            (0.0, 0.99, 40.0, 1.0), (0.0, 2.99, 46.0, 1.0), (0.0, 3.0, 46.0, 1.0), (0.0, None, 46.0, 1.0)]
    df = spark.createDataFrame(rows, "pickup_distance double, dropoff_distance double, ATD double, "
                                     "preparation_time_minutes double")
    out = features.speed_flags(features.distance_features(df)).collect()
    assert out[0]["distance_ratio"] == pytest.approx(100.0)
    assert [r["long_delivery_flag"] for r in out[1:3]] == [0, 1]
    assert (out[3]["estimated_speed_kmh"], out[3]["speed_below_threshold"]) == (pytest.approx(10.0), 0)
    assert (out[4]["estimated_speed_kmh"], out[4]["speed_below_threshold"]) == (pytest.approx(8.0), 1)
    assert (out[5]["estimated_speed_kmh"], out[5]["speed_below_threshold"]) == (None, 0)
    assert [r["is_short_trip_long_time"] for r in out[6:9]] == [1, 0, 0]
    assert [r["is_high_traffic_suspected"] for r in out[9:12]] == [1, 0, 0]
    assert out[11]["total_distance_km"] is None and out[11]["long_delivery_flag"] == 0


def test_category_codes_and_complexity(spark):
    df = spark.createDataFrame(
        [("Web", "Motorbike"), ("POS", "Fleet"), (None, "SUV"), ("Tablet", "Bicycle"), ("Web", None),
         ("Web", " Fleet")],
        "merchant_surface string, courier_flow string",
    ).withColumns({"geo_archetype": F.lit("g"), "territory": F.lit(None).cast("string")})
    out = features.category_codes(df).collect()
    assert [r["merchant_surface_encoded"] for r in out] == [2, 0, -1, 1, 2, 2]
    assert [r["courier_flow_complexity_score"] for r in out] == [1, 2, 3, 4, 4, 4]
    assert {r["territory_encoded"] for r in out} == {-1}
    # Unseen values are -1 when a saved dictionary is reused.
    dictionary = features.fit_category_dictionary(df.limit(2))
    later = features.category_codes(df, dictionary).collect()
    assert later[3]["merchant_surface_encoded"] == -1


def test_winsorize_example_and_nulls(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 100.0, None]], "pickup_distance double")
    bounds = outliers.winsorize_bounds(df, ["pickup_distance"])
    b = bounds.first()
    assert (b["lower"], b["upper"]) == (pytest.approx(1.04), pytest.approx(96.16))
    clipped = [r[0] for r in outliers.clip_to_bounds(df, bounds).collect()]
    assert clipped[:5] == [pytest.approx(1.04), 2.0, 3.0, 4.0, pytest.approx(96.16)] and clipped[5] is None


def test_exact_quantiles_equal_a_sorted_list(spark):
    # Odd rows on purpose: repeats, negatives, NaN and null.
    values = [float((i * 7919) % 1013) - 300.0 for i in range(5000)] + [5.0] * 700 + [float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    probs = [0.0, 0.01, 0.25, 0.5, 0.9, 0.99, 1.0]
    direct = bracketed = exact_quantiles(df, ["x"], probs)["x"]["values"]
    clean = sorted(v for v in values if v is not None and not math.isnan(v))
    n = len(clean)
    brute = []
    for q in probs:
        pos = (n - 1) * q
        lo = math.floor(pos)
        hi = min(lo + 1, n - 1)
        brute.append(clean[lo] + (clean[hi] - clean[lo]) * (pos - lo))
    assert direct == pytest.approx(brute)
    assert bracketed == pytest.approx(brute)


def test_date_filter_keeps_only_first_instant_of_end(spark):
    df = spark.createDataFrame([(TS(2025, 3, 31),), (TS(2025, 3, 31, 0, 0, 1),), (None,)],
                               "eater_request_timestamp_local timestamp_ntz")
    kept = reports.date_range_filter(df, "2025-03-01", "2025-03-31").collect()
    assert [r[0] for r in kept] == [TS(2025, 3, 31)]
    whole = reports.date_range_filter(df, "2025-03-01", "2025-03-31", whole_end_day=True).count()
    assert whole == 2


def test_weekday_profile_always_seven_rows(spark):
    df = spark.createDataFrame([(0, 10.0), (0, 20.0)], "order_dayofweek int, ATD double")
    out = reports.atd_by_weekday(df).orderBy("order_dayofweek").collect()
    assert len(out) == 7 and out[0]["mean_atd"] == 15.0
    assert sum(r["mean_atd"] is None for r in out) == 6


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 33.0)], "ATD double, prediction double")
    m = modeling.regression_metrics(df).first()
    assert (m["mae"], m["rmse"], m["r2"]) == (pytest.approx(2.3333, abs=1e-4), pytest.approx(2.3805, abs=1e-4),
                                              pytest.approx(0.915, abs=1e-4))
    flat = spark.createDataFrame([(10.0, 12.0), (10.0, 9.0)], "ATD double, prediction double")
    assert modeling.regression_metrics(flat).first()["r2"] is None


def test_student_t_quantiles():
    assert student_t_quantile(0.975, 1) == pytest.approx(12.7062, abs=1e-4)
    assert student_t_quantile(0.975, 10) == pytest.approx(2.2281, abs=1e-4)
    assert student_t_quantile(0.975, 1e9) == pytest.approx(1.95996, abs=1e-4)


def test_reader_by_suffix(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        readers.scan_by_extension(spark, str(tmp_path / "missing.csv"))
    (tmp_path / "x.json").write_text("{}")
    with pytest.raises(ValueError):
        readers.scan_by_extension(spark, str(tmp_path / "x.json"))
    (tmp_path / "X.CSV").write_text("a,b\n1, x \n")
    rows = readers.scan_by_extension(spark, str(tmp_path / "X.CSV")).collect()
    assert rows[0]["b"] == " x "


def test_results_do_not_depend_on_session_zone(spark, sf001):
    from tripwise.plans import export_jobs, weekly_jobs

    jobs = [weekly_jobs.weekly_delivery_metrics_job, export_jobs.stage_durations_job,
            export_jobs.order_time_features_job, export_jobs.weather_join_job, export_jobs.clean_deliveries_job]
    before = [sorted(map(tuple, job(spark, sf001).collect()), key=repr) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [sorted(map(tuple, job(spark, sf001).collect()), key=repr) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for b, a in zip(before, after):
        assert b == a


def test_named_weekly_steps(spark, sf001):
    from tripwise.operators.weekly import atd_minutes, city_region_join
    from tripwise.sources.tables import read_table

    cities = read_table(spark, sf001, "dim_city")
    joined = city_region_join(cities, read_table(spark, sf001, "city_strategy"))
    assert {"city_population", "region_population", "territory"} <= set(joined.columns)
    assert joined.select("city_id").distinct().count() == cities.count()
    rows = spark.createDataFrame([(TS(2025, 3, 3, 1, 30), TS(2025, 3, 3, 1, 31, 30, 600000))],
                                 "eater_request_timestamp_local timestamp_ntz, "
                                 "order_final_state_timestamp_local timestamp_ntz")
    assert atd_minutes(rows).first()["atd"] == pytest.approx(1.51)
    cities.createOrReplaceTempView("cities_view")
    assert readers.scan_table(spark, "cities_view").count() == cities.count()


def test_winsorize_in_one_call(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 100.0, None]], "ATD double")
    out = [r[0] for r in outliers.winsorize(df, ["ATD"]).collect()]
    assert out[0] == pytest.approx(1.04) and out[4] == pytest.approx(96.16) and out[5] is None


def test_exact_quantiles_of_two_values_repeated_many_times(spark):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, 1.0D, 2.0D) as x", "cast(null as double) as y")
    found = exact_quantiles(df, ["x", "y"], [0.0, 0.33, 0.34, 1.0])
    assert found["x"] == {"n": 60_000, "values": [1.0, 1.0, 2.0, 2.0]}
    assert found["y"] == {"n": 0, "values": None}


def test_text_with_a_final_newline_is_not_a_number_or_a_time():
    import re

    from tripwise.operators.cleaning import DECIMAL_PATTERN, TIMESTAMP_PATTERN

    for pattern, text in ((DECIMAL_PATTERN, "1.5"), (TIMESTAMP_PATTERN, "2025-03-01 10:00:00")):
        python_pattern = pattern.replace(r"\z", r"\Z")
        assert re.search(python_pattern, text) and not re.search(python_pattern, text + "\n")


def test_repeated_plans_are_counted_before_the_first_shuffle(spark):
    from tripwise.operators.audits import duplicate_final_plans

    plans = spark.createDataFrame([("a", 1, True, "completed")] * 3 + [("b", 2, True, "completed")], "jobuuid string, cityid long, isfinalplan boolean, delivery_status string")
    found = duplicate_final_plans(plans)
    assert [tuple(r) for r in found.collect()] == [("a", 3, 1, 1)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "partial_count" in plan and "REPARTITION" not in found._jdf.queryExecution().executedPlan().toString()
