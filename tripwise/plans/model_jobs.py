"""Modelling jobs: prepare, split, fit, rank, save, explain and score.

``model_training_run`` is the whole job; it writes a model store (best
model, category dictionary, clip bounds, leaderboard, importances and the
test split) under the shared checkpoint folder.  The scoring and
explanation jobs read that store, training it first only when it is
missing, as a scheduled scoring job would read the latest trained model.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise import __version__
from tripwise.config import DATE_COLUMN, FEATURES, ID_COLUMN, LEAK_FREE_FEATURES, TARGET, WINSORIZED_COLUMNS
from tripwise.operators import explanations, modeling
from tripwise.operators.cleaning import clean_deliveries
from tripwise.operators.drift import feature_drift
from tripwise.operators.features import delivery_features, fit_category_dictionary, materialize
from tripwise.operators.outliers import (
    approx_winsorize_bounds,
    clip_to_bounds,
    drop_duplicate_rows,
    valid_atd_filter,
    winsorize_bounds,
)
from tripwise.plans.export_jobs import dictionary_path_for, export_to_processed, processed_deliveries
from tripwise.session import checkpoint_root, checkpointed, work_dir
from tripwise.sources.readers import path_exists
from tripwise.sources.sinks import sink_parquet
from tripwise.sources.tables import export_tables


log = logging.getLogger(__name__)


@dataclass
class TrainingData:
    dictionary: DataFrame
    bounds: DataFrame
    prepared: DataFrame
    frame: DataFrame
    dropped: int
    split: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.split.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.split.filter(F.col("split") == "test")


def processed_with_dictionary(spark: SparkSession, source_dir: str, dictionary: DataFrame | None = None):
    """Processed deliveries coded with a given dictionary (fitted on this batch when None)."""
    t = export_tables(spark, source_dir)
    interim = clean_deliveries(t.delivery_export)
    if dictionary is None:
        dictionary = materialize(fit_category_dictionary(interim))
    return delivery_features(interim, t.weather_rain, t.weather_temp, dictionary), dictionary


def prepare_training_rows(processed: DataFrame, bounds: DataFrame | None = None,
                          materialize_valid: bool = False) -> tuple[DataFrame, DataFrame]:
    """Keep positive ATD, clip the four measures, drop whole-row duplicates; returns rows and bounds.

    With ``materialize_valid`` the valid rows are checkpointed first, since
    fitting the bounds and clipping read them again.
    """
    valid = valid_atd_filter(processed)
    if materialize_valid:
        valid = checkpointed(valid)
    if bounds is None:
        bounds = winsorize_bounds(valid, WINSORIZED_COLUMNS)
    return drop_duplicate_rows(clip_to_bounds(valid, bounds)), bounds


def training_data(spark: SparkSession, source_dir: str, features: list[str] = FEATURES) -> TrainingData:
    processed, dictionary = processed_with_dictionary(spark, source_dir)
    return training_data_from(processed, dictionary, features)


def training_data_from(processed: DataFrame, dictionary: DataFrame, features: list[str] = FEATURES) -> TrainingData:
    """Training rows, clip bounds, model table and monthly split of a processed table."""
    prepared, bounds = prepare_training_rows(processed, materialize_valid=True)
    # One checkpoint of the model columns serves the dropped-row count and both splits.
    tagged = checkpointed(
        prepared.select(ID_COLUMN, DATE_COLUMN, *features, TARGET).withColumn(
            "__complete", modeling.complete_rows(features))
    )
    dropped = tagged.filter(~F.col("__complete")).count()
    frame = tagged.filter(F.col("__complete")).drop("__complete")
    split = modeling.temporal_split(frame)
    return TrainingData(dictionary, bounds, prepared, frame, dropped, split)


# --- single steps ----------------------------------------------------------------


def winsorize_bounds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the clip bounds on valid rows and save them; returns the saved table."""
    out = work_dir(spark, "bounds")
    bounds = winsorize_bounds(valid_atd_filter(processed_deliveries(spark, source_dir)), WINSORIZED_COLUMNS)
    sink_parquet(bounds, f"{out}/winsorize_bounds.parquet")
    return spark.read.parquet(f"{out}/winsorize_bounds.parquet")


def approx_winsorize_bounds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_winsorize_bounds(valid_atd_filter(processed_deliveries(spark, source_dir)), WINSORIZED_COLUMNS)


def prepare_training_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rows, _ = prepare_training_rows(processed_deliveries(spark, source_dir))
    return rows.select(ID_COLUMN, DATE_COLUMN, *WINSORIZED_COLUMNS)


def model_frame_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model table; the number of rows dropped for missing values is logged."""
    rows, _ = prepare_training_rows(processed_deliveries(spark, source_dir))
    frame, dropped = modeling.model_frame(rows)
    log.info("model table: %d rows dropped for missing features or label", dropped)
    return frame


def temporal_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rows, _ = prepare_training_rows(processed_deliveries(spark, source_dir))
    frame, _dropped = modeling.model_frame(rows)
    return modeling.temporal_split(frame).select(ID_COLUMN, DATE_COLUMN, "split")


def _fit_and_predict(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    data = training_data(spark, source_dir)
    model = modeling.fit_model(name, data.train)
    return model.predict(data.test).select(ID_COLUMN, "prediction")


def fit_linear_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fit_and_predict(spark, source_dir, "linear")


def fit_random_forest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fit_and_predict(spark, source_dir, "random_forest")


def fit_boosted_shallow_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fit_and_predict(spark, source_dir, "boosted_shallow")


def fit_boosted_deep_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fit_and_predict(spark, source_dir, "boosted_deep")


def regression_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    data = training_data(spark, source_dir)
    model = modeling.fit_linear(data.train)
    return modeling.regression_metrics(model.predict(data.test))


def leak_free_leaderboard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four models again on the 18 features known before delivery."""
    data = training_data(spark, source_dir, LEAK_FREE_FEATURES)
    models = modeling.fit_models(data.train, LEAK_FREE_FEATURES)
    return modeling.leaderboard(models, data.test)


# --- the whole training run and its model store -------------------------------------------


def model_store_path(spark: SparkSession, source_dir: str, features: list[str] = FEATURES) -> str:
    """The default store of a source: another one as soon as the source's tables hold other rows."""
    t = export_tables(spark, source_dir)
    content = [
        df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
        for df in (t.delivery_export, t.weather_rain, t.weather_temp)
    ]
    key = hashlib.sha1(f"{content}|{','.join(features)}|{__version__}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/model-store-{key}"


def published_run(spark: SparkSession, store: str) -> str | None:
    """Folder of the run that a store published last; runs that stopped half-way were never published."""
    if not path_exists(spark, f"{store}/published"):
        return None
    runs = spark.read.schema("run string, at timestamp").parquet(f"{store}/published")
    latest = runs.orderBy(F.desc("at")).first()
    return f"{store}/{latest['run']}" if latest else None


def train_and_publish(spark: SparkSession, source_dir: str, store: str) -> str:
    """Train into a new folder of the store, then publish it; returns the folder."""
    run = f"run-{uuid.uuid4().hex[:12]}"
    train_from_source(spark, source_dir, f"{store}/{run}")
    spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("at")).write.mode("append").parquet(f"{store}/published")
    return f"{store}/{run}"


def model_training_run(spark: SparkSession, processed: DataFrame, dictionary: DataFrame, store: str,
                       features: list[str] = FEATURES) -> DataFrame:
    """Prepare, split, fit the four models, rank them, save the best with its artifacts."""
    data = training_data_from(processed, dictionary, features)
    models = modeling.fit_models(data.train, features)
    board = modeling.leaderboard(models, data.test)
    sink_parquet(board, f"{store}/leaderboard.parquet")
    best_row = spark.read.parquet(f"{store}/leaderboard.parquet").orderBy(
        F.col("MAE").asc_nulls_last(), "Model").first()
    best = models[best_row["Model"]]
    modeling.save_model(spark, best, f"{store}/best")
    sink_parquet(data.dictionary, f"{store}/best/category_dictionary.parquet")
    sink_parquet(data.bounds, f"{store}/best/winsorize_bounds.parquet")
    sink_parquet(data.split, f"{store}/split.parquet")
    test = spark.read.parquet(f"{store}/split.parquet").filter(F.col("split") == "test")
    original = best.predict(test).select(ID_COLUMN, F.col("prediction").alias("original"))
    reloaded = modeling.load_model(spark, f"{store}/best").predict(test).select(
        ID_COLUMN, F.col("prediction").alias("reloaded"))
    # Compare prediction multisets per trip: equal rows must give equal predictions.
    a = original.groupBy(ID_COLUMN, "original").count()
    b = reloaded.groupBy(ID_COLUMN, F.col("reloaded").alias("original")).count()
    matches = a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    spark.createDataFrame([(best_row["Model"], best_row["MAE"], matches)],
                          "Model string, MAE double, reload_matches boolean") \
        .coalesce(1).write.mode("overwrite").parquet(f"{store}/saved.parquet")
    tree = best if isinstance(best, modeling.TreeModel) else models["random_forest"]
    imp = spark.createDataFrame(tree.importances(), "feature string, importance double").orderBy(
        F.desc("importance"), "feature")
    sink_parquet(imp, f"{store}/feature_importances.parquet")
    spark.createDataFrame([(data.dropped,)], "rows_dropped_for_missing_features bigint") \
        .coalesce(1).write.mode("overwrite").parquet(f"{store}/frame_report.parquet")
    return spark.read.parquet(f"{store}/leaderboard.parquet").orderBy(F.col("MAE").asc_nulls_last(), "Model")


def train_from_source(spark: SparkSession, source_dir: str, store: str) -> DataFrame:
    """Write the processed table (with its dictionary), read it back, and train into the store."""
    out = work_dir(spark, "processed")
    processed_path = f"{out}/processed.parquet"
    export_to_processed_job_paths(spark, source_dir, out)
    processed = spark.read.parquet(processed_path)
    dictionary = spark.read.parquet(dictionary_path_for(processed_path))
    return model_training_run(spark, processed, dictionary, store)


def export_to_processed_job_paths(spark: SparkSession, source_dir: str, out: str) -> None:
    base = source_dir.rstrip("/")
    export_to_processed(
        spark, f"{base}/delivery_export.parquet", f"{base}/weather_rain.parquet", f"{base}/weather_temp.parquet",
        f"{out}/interim.parquet", f"{out}/interim.csv", f"{out}/processed.parquet",
    )


def _leaderboard(spark: SparkSession, run: str) -> DataFrame:
    return spark.read.parquet(f"{run}/leaderboard.parquet").orderBy(F.col("MAE").asc_nulls_last(), "Model")


def model_training_run_job(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Run the whole training job, publish it in a model store and return the leaderboard."""
    return _leaderboard(spark, train_and_publish(spark, source_dir, store or model_store_path(spark, source_dir)))


def ensure_model_store(spark: SparkSession, source_dir: str) -> str:
    """The published run for the source's present tables, trained now if there is none."""
    store = model_store_path(spark, source_dir)
    return published_run(spark, store) or train_and_publish(spark, source_dir, store)


def model_leaderboard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _leaderboard(spark, ensure_model_store(spark, source_dir))


def save_best_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{ensure_model_store(spark, source_dir)}/saved.parquet")


def feature_importances_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = ensure_model_store(spark, source_dir)
    return spark.read.parquet(f"{store}/feature_importances.parquet").orderBy(F.desc("importance"), "feature")


def actual_vs_predicted_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test rows scored by the saved best model, with the label range on every row."""
    store = ensure_model_store(spark, source_dir)
    model = modeling.load_model(spark, f"{store}/best")
    test = spark.read.parquet(f"{store}/split.parquet").filter(F.col("split") == "test")
    lo, hi = test.agg(F.min(TARGET), F.max(TARGET)).first()
    return model.predict(test).select(
        ID_COLUMN,
        F.col(TARGET).alias("actual"),
        F.col("prediction").alias("predicted"),
        F.lit(lo).cast("double").alias("label_min"),
        F.lit(hi).cast("double").alias("label_max"),
    )


def explain_predictions(spark: SparkSession, run: str) -> DataFrame:
    """Minutes that each feature adds to the saved model's prediction, for every test row of a training run."""
    model = modeling.load_model(spark, f"{run}/best")
    split = spark.read.parquet(f"{run}/split.parquet")
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    if isinstance(model, modeling.LinearModel):
        return explanations.explain_linear(model, train, test)
    return explanations.explain_trees(model, explanations.saved_trees(spark, model, f"{run}/best/model"), test)


def prediction_explanations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why the saved best model predicts what it does for each delivery of the test month."""
    return explain_predictions(spark, ensure_model_store(spark, source_dir))


def score_deliveries(spark: SparkSession, source_dir: str, store: str) -> DataFrame:
    """Score a batch with the saved model, dictionary and feature clip bounds; the label is untouched."""
    model = modeling.load_model(spark, f"{store}/best")
    dictionary = spark.read.parquet(f"{store}/best/category_dictionary.parquet")
    bounds = spark.read.parquet(f"{store}/best/winsorize_bounds.parquet").filter(F.col("column_name") != TARGET)
    processed, _ = processed_with_dictionary(spark, source_dir, dictionary)
    return model.predict(clip_to_bounds(processed, bounds)).select(ID_COLUMN, "prediction")


def score_new_deliveries_job(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Score a batch with the model that ``store`` published last; without a store, with the batch's own model."""
    run = published_run(spark, store) if store else ensure_model_store(spark, source_dir)
    if run is None:
        raise FileNotFoundError(f"no published model in {store}")
    out = work_dir(spark, "scored")
    sink_parquet(score_deliveries(spark, source_dir, run), f"{out}/scored.parquet")
    return spark.read.parquet(f"{out}/scored.parquet")


def model_error_by_territory(scored: DataFrame) -> DataFrame:
    """Test rows, MAE and mean signed error (prediction minus actual) per territory code."""
    e = F.col("prediction") - F.col(TARGET)
    return scored.groupBy("territory_encoded").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e).alias("bias"),
    )


def model_error_by_territory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the saved best model errs: its test-month error per territory code."""
    store = ensure_model_store(spark, source_dir)
    model = modeling.load_model(spark, f"{store}/best")
    test = spark.read.parquet(f"{store}/split.parquet").filter(F.col("split") == "test")
    return model_error_by_territory(model.predict(test))


def feature_drift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each model feature of the test month differs from the training month, to tell when to retrain."""
    return feature_drift(processed_deliveries(spark, source_dir))
