"""Jobs without a SQL form: models, samples, sketches, trend lines and streaming restarts.

Each is checked against a brute-force computation, an exact round trip or
the laws its result must obey.
"""

from __future__ import annotations

import math
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_rows
from tripwise.config import FEATURES
from tripwise.operators import modeling, reports
from tripwise.plans import dashboard_jobs, dashboard_sql, export_sql, model_jobs
from tripwise.streaming import jobs as streaming_jobs


@pytest.fixture(scope="module")
def training(spark, sf001):
    return model_jobs.training_data(spark, sf001)


def test_linear_matches_numpy_least_squares(spark, training):
    train = training.train.toPandas()
    test = training.test.toPandas()
    model = modeling.fit_linear(training.train)
    x = np.column_stack([np.ones(len(train)), train[FEATURES].to_numpy(dtype=float)])
    beta, *_ = np.linalg.lstsq(x, train["ATD"].to_numpy(dtype=float), rcond=None)
    expected = np.column_stack([np.ones(len(test)), test[FEATURES].to_numpy(dtype=float)]) @ beta
    got = model.predict(training.test).select("prediction").toPandas()["prediction"].to_numpy()
    assert np.allclose(got, expected, rtol=1e-6, atol=1e-6)


def test_train_and_test_are_disjoint_months(training):
    months = training.split.groupBy("split").agg(F.collect_set(F.month("restaurant_offered_timestamp_local")))
    found = {r[0]: set(r[1]) for r in months.collect()}
    assert found == {"train": {3}, "test": {4}}


def test_tree_models_beat_the_mean_and_are_deterministic(spark, training):
    baseline = modeling.mean_baseline_mae(training.train, training.test)
    lo, hi = training.train.agg(F.min("ATD"), F.max("ATD")).first()
    forest = modeling.fit_random_forest(training.train, trees=20, max_depth=8)
    again = modeling.fit_random_forest(training.train, trees=20, max_depth=8)
    p1 = forest.predict(training.test).select("delivery_trip_uuid", "prediction")
    p2 = again.predict(training.test).select("delivery_trip_uuid", "prediction")
    assert p1.exceptAll(p2).isEmpty()
    assert p1.filter((F.col("prediction") < lo - 1e-9) | (F.col("prediction") > hi + 1e-9)).isEmpty()
    for model in (forest, modeling.fit_boosted_shallow(training.train, rounds=10),
                  modeling.fit_boosted_deep(training.train, rounds=10)):
        mae = modeling.regression_metrics(model.predict(training.test)).first()["mae"]
        assert mae < baseline
    imp = dict(forest.importances())
    assert set(imp) == set(FEATURES) and math.isclose(sum(imp.values()), 1.0, rel_tol=1e-9)
    assert min(imp.values()) >= 0


def test_training_run_saves_and_reloads(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    processed, dictionary = model_jobs.processed_with_dictionary(spark, sf001)
    board = model_jobs.model_training_run(spark, processed, dictionary, store).collect()
    assert [r["Model"] for r in board] == sorted([r["Model"] for r in board], key=lambda m: next(
        r["MAE"] for r in board if r["Model"] == m))
    assert {r["Model"] for r in board} == set(modeling.MODEL_NAMES)
    linear = spark.read.parquet(f"{store}/leaderboard.parquet").filter("Model = 'linear'").first()
    metrics = model_jobs.regression_metrics_job(spark, sf001).first()
    assert linear["MAE"] == pytest.approx(metrics["mae"], abs=1e-4)
    saved = spark.read.parquet(f"{store}/saved.parquet").first()
    assert saved["reload_matches"] is True and saved["Model"] == board[0]["Model"]
    imp = spark.read.parquet(f"{store}/feature_importances.parquet").collect()
    assert len(imp) == 25 and sum(r["importance"] for r in imp) == pytest.approx(1.0)
    # Scoring with the saved artifacts reproduces the saved model's test predictions.
    scored = model_jobs.score_deliveries(spark, sf001, store)
    test = spark.read.parquet(f"{store}/split.parquet").filter("split = 'test'")
    original = modeling.load_model(spark, f"{store}/best").predict(test).select("delivery_trip_uuid", "prediction")
    shared = original.join(scored.withColumnRenamed("prediction", "scored"), "delivery_trip_uuid")
    assert shared.count() > 0
    close = shared.filter(F.abs(F.col("prediction") - F.col("scored")) <= 1e-9).select("delivery_trip_uuid").distinct()
    assert close.count() == shared.select("delivery_trip_uuid").distinct().count()


def test_scatter_sample_rows_are_real_and_bounded(spark, sf001):
    sample = dashboard_jobs.scatter_sample_job(spark, sf001)
    again = dashboard_jobs.scatter_sample_job(spark, sf001)
    assert sample.exceptAll(again).isEmpty()
    rows = dashboard_jobs.report_rows(spark, sf001)
    for x in ["pickup_distance", "dropoff_distance", "total_distance_km", "preparation_time_minutes"]:
        pool = rows.filter(F.col(x).isNotNull() & F.col("ATD").isNotNull()).select(
            "delivery_trip_uuid", F.col(x).cast("double").alias("x"), "ATD")
        mine = sample.filter(F.col("x_name") == x).select("delivery_trip_uuid", "x", "ATD")
        assert mine.count() == min(5000, pool.count())
        assert mine.exceptAll(pool).isEmpty()
    small = dashboard_jobs.reports.scatter_sample(rows, n=50)
    assert small.groupBy("x_name").count().filter("count <> 50").isEmpty()


def test_trendline_matches_closed_form(spark, sf001):
    rows = dashboard_jobs.report_rows(spark, sf001).select("dropoff_distance", "ATD").toPandas().dropna()
    x, y = rows["dropoff_distance"].to_numpy(), rows["ATD"].to_numpy()
    slope, intercept = np.polyfit(x, y, 1)
    resid = y - (slope * x + intercept)
    s = math.sqrt((resid ** 2).sum() / (len(x) - 2))
    out = {r["x_name"]: r for r in dashboard_jobs.atd_trendline_job(spark, sf001).collect()}["dropoff_distance"]
    assert out["n"] == len(x)
    assert out["slope"] == pytest.approx(slope, rel=1e-9)
    assert out["intercept"] == pytest.approx(intercept, rel=1e-9)
    assert out["band_half_width"] == pytest.approx(1.96 * s / math.sqrt(len(x)), rel=2e-3)


def _ranks_ok(values, v, q, tol):
    n = len(values)
    target = math.ceil(q * n)
    lo_rank = sum(1 for a in values if a < v) + 1
    hi_rank = sum(1 for a in values if a <= v)
    return lo_rank - tol <= target <= hi_rank + tol


def test_approx_quantiles_within_rank_error(spark, sf001):
    rows = dashboard_jobs.report_rows(spark, sf001).select(
        "territory", F.trunc(F.to_date("eater_request_timestamp_local"), "week").alias("week"), "ATD"
    ).filter("ATD IS NOT NULL").toPandas()
    groups = {k: sorted(g["ATD"]) for k, g in rows.groupby(["territory", "week"], dropna=False)}
    for r in dashboard_jobs.approx_atd_quantiles_job(spark, sf001).collect():
        values = groups[(r["territory"], r["week"])]
        assert r["n"] == len(values)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _ranks_ok(values, r[name], q, 0.01 * len(values))


def test_approx_winsorize_bounds_within_rank_error(spark, sf001):
    df = model_jobs.approx_winsorize_bounds_job(spark, sf001).collect()
    valid = model_jobs.valid_atd_filter(model_jobs.processed_deliveries(spark, sf001)).toPandas()
    for r in df:
        values = sorted(valid[r["column_name"]].dropna())
        assert r["n"] == len(values)
        assert _ranks_ok(values, r["lower"], 0.01, 0.001 * len(values) + 1)
        assert _ranks_ok(values, r["upper"], 0.99, 0.001 * len(values) + 1)


def test_approx_courier_counts_close_to_exact(spark, sf001):
    approx = dashboard_jobs.approx_courier_counts_job(spark, sf001)
    rows = dashboard_jobs.report_rows(spark, sf001)
    exact = rows.groupBy("territory", F.to_date("eater_request_timestamp_local").alias("period")).agg(
        F.count(F.lit(1)).alias("orders_exact"), F.count_distinct("driver_uuid").alias("couriers"))
    joined = approx.join(exact, ["territory", "period"], "full_outer").collect()
    assert all(r["orders"] == r["orders_exact"] for r in joined)
    good = sum(abs(r["couriers_approx"] - r["couriers"]) <= 0.05 * max(r["couriers"], 1) for r in joined)
    assert good >= 0.95 * len(joined)
    assert all(r["couriers_approx"] <= r["orders"] for r in joined)


def test_streaming_daily_atd_matches_sql(spark, sf001):
    assert_same_rows(streaming_jobs.streaming_daily_atd_job(spark, sf001), sf001,
                     dashboard_sql.STREAMING_DAILY_ATD_SQL)


def test_replayed_batch_of_daily_totals_counts_once(spark, tmp_path):
    table = str(tmp_path / "courier-days")
    # deliveries made up for this test; one has neither courier nor territory nor time
    rows = lambda *found: spark.createDataFrame(found, "territory string, driver_uuid string, t string, ATD double").select(
        "territory", "driver_uuid", F.col("t").cast("timestamp_ntz").alias("eater_request_timestamp_local"), "ATD")
    streaming_jobs.add_daily_totals(rows(("A", "x", "2025-03-03 10:00:00", 10.0), ("A", "x", "2025-03-04 10:00:00", 30.0), (None, None, None, None)), 0, table)
    for _ in range(2):
        streaming_jobs.add_daily_totals(rows(("A", "x", "2025-03-03 11:00:00", 20.0), ("A", "y", "2025-03-03 12:00:00", None), (None, None, None, 5.0)), 1, table)
    got = streaming_jobs.daily_atd(spark.read.schema(streaming_jobs.COURIER_DAY_DDL).parquet(table)).collect()
    assert {(r.territory, str(r.period), r.orders, r.couriers, r.mean_atd) for r in got} == {
        ("A", "2025-03-03", 3, 2, 15.0), ("A", "2025-03-04", 1, 1, 30.0), (None, "None", 2, 0, 5.0)}


def _split_export(spark, source: str, folder: str, parts: int) -> None:
    """Write the export as several Parquet files, as if they arrived one by one."""
    df = spark.read.parquet(os.path.join(source, "delivery_export.parquet"))
    df.repartition(parts).write.mode("overwrite").parquet(folder)


def test_streaming_survives_restart_without_loss_or_duplicates(spark, sf001, tmp_path):
    inbox = str(tmp_path / "inbox")
    staged = str(tmp_path / "staged")
    _split_export(spark, sf001, staged, 4)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.makedirs(inbox)
    sink, ckpt = str(tmp_path / "interim"), str(tmp_path / "ckpt")
    log, log_ckpt = str(tmp_path / "log"), str(tmp_path / "log_ckpt")
    for i, name in enumerate(files):
        shutil.copy(os.path.join(staged, name), os.path.join(inbox, name))
        clean = streaming_jobs.streaming_clean_deliveries(spark, inbox, sink, ckpt, max_files=1)
        daily = streaming_jobs.streaming_daily_atd(spark, inbox, log, log_ckpt, max_files=1)
        if i == 0:
            # A rerun with nothing new must not duplicate anything.
            again = streaming_jobs.streaming_clean_deliveries(spark, inbox, sink, ckpt)
            assert again.count() == clean.count()
    _, expected = duckdb_rows(sf001, export_sql.CLEAN_DELIVERIES_SQL)
    assert clean.count() == len(expected)
    assert_same_rows(daily, sf001, dashboard_sql.STREAMING_DAILY_ATD_SQL)


def test_scatter_sample_equals_full_sort(spark, sf001):
    rows = dashboard_jobs.report_rows(spark, sf001)
    n = 40
    got = dashboard_jobs.reports.scatter_sample(rows, ["dropoff_distance"], n=n, seed=7)
    pool = rows.filter(F.col("dropoff_distance").isNotNull() & F.col("ATD").isNotNull()).select(
        F.lit("dropoff_distance").alias("x_name"), "delivery_trip_uuid",
        F.col("dropoff_distance").cast("double").alias("x"), F.col("ATD").cast("double").alias("ATD"))
    copy = F.row_number().over(Window.partitionBy(*pool.columns).orderBy("ATD")).cast("long")
    key = F.xxhash64(F.lit(7), "x_name", "delivery_trip_uuid", "x", "ATD", "copy")
    brute = pool.withColumn("copy", copy).orderBy(key, "delivery_trip_uuid", "x", "ATD").limit(n).drop("copy")
    assert got.exceptAll(brute).isEmpty() and brute.exceptAll(got).isEmpty()


def test_model_error_by_territory_adds_up(spark):
    df = spark.createDataFrame([(0, 10.0, 12.0), (0, 20.0, 18.0), (1, 30.0, 33.0)],
                               "territory_encoded int, ATD double, prediction double")
    out = {r["territory_encoded"]: r for r in model_jobs.model_error_by_territory(df).collect()}
    assert (out[0]["rows"], out[0]["mae"], out[0]["bias"]) == (2, 2.0, 0.0)
    assert (out[1]["mae"], out[1]["bias"]) == (3.0, 3.0)


def test_linear_fit_is_the_shortest_solution(spark):
    train = spark.range(50).selectExpr("cast(id as double) as a", "10.0D * id as b", "3.0D * id + 1 as y")
    model = modeling.fit_linear(train, ["a", "b"], "y")
    prediction = model.predict(train).selectExpr("max(abs(prediction - y))").first()[0]
    assert prediction < 1e-6
    assert np.allclose(model.coefficients, [3 / 101, 30 / 101])


def test_scatter_sample_draws_copies_one_by_one(spark):
    # 20 kinds of row with 100 copies each: a uniform sample of 200 meets nearly all kinds.
    rows = spark.range(2000).selectExpr("concat('t', id % 20) as delivery_trip_uuid", "cast(id % 20 as double) as m", "30.0D as ATD")
    sample = reports.scatter_sample(rows, ["m"], n=200)
    assert sample.count() == 200
    assert sample.select("delivery_trip_uuid").distinct().count() >= 18
