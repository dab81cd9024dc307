"""Delivery-time regression: model table, monthly split, four learners, metrics.

Training data is cut from its lineage with a reliable checkpoint before
fitting, since every learner passes over it many times.  Least squares is
solved from distributed normal equations: one aggregation of the
feature cross-products (a 26 x 26 matrix, whatever the row count) and a
minimum-norm solve on the driver.  The forest and the boosted trees are MLlib
models, whose trees ``forest`` and ``boosting`` grow.
"""

from __future__ import annotations

import json
import math
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.config import DATE_COLUMN, FEATURES, ID_COLUMN, TARGET
from tripwise.operators.boosting import grow_boosted
from tripwise.operators.forest import BINS, grow_forest
from tripwise.session import work_dir

MODEL_NAMES = ["linear", "random_forest", "boosted_shallow", "boosted_deep"]


def complete_rows(features: list[str]) -> Column:
    ok = F.lit(True)
    for c in [*features, TARGET]:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return ok


def model_frame(prepared: DataFrame, features: list[str] = FEATURES, count_dropped: bool = True
                ) -> tuple[DataFrame, int | None]:
    """Id, offer time, the ordered features and the label; rows with a missing value are dropped.

    Returns the frame and the number of dropped rows (None when not counted).
    """
    tagged = prepared.select(ID_COLUMN, DATE_COLUMN, *features, TARGET).withColumn(
        "__complete", complete_rows(features))
    dropped = tagged.filter(~F.col("__complete")).count() if count_dropped else None
    return tagged.filter(F.col("__complete")).drop("__complete"), dropped


def temporal_split(frame: DataFrame, train_month: int = 3, test_month: int = 4) -> DataFrame:
    """'train' for the train month, 'test' for the test month of the offer time, whatever the year."""
    m = F.month(F.col(DATE_COLUMN))
    split = F.when(m == train_month, "train").when(m == test_month, "test")
    return frame.withColumn("split", split).filter(F.col("split").isNotNull())


def _all_present(features: list[str]) -> Column:
    ok = F.lit(True)
    for c in features:
        ok = ok & F.col(c).isNotNull()
    return ok


class LinearModel:
    """Ordinary least squares with intercept; predictions are a built-in column expression."""

    kind = "linear"

    def __init__(self, features: list[str], coefficients: list[float], intercept: float):
        self.features = list(features)
        self.coefficients = [float(b) for b in coefficients]
        self.intercept = float(intercept)

    def prediction(self) -> Column:
        expr = F.lit(self.intercept)
        for c, b in zip(self.features, self.coefficients):
            expr = expr + F.lit(b) * F.col(c).cast("double")
        return expr

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self.prediction())

    def save(self, spark, path: str) -> None:
        payload = json.dumps({"features": self.features, "coefficients": self.coefficients,
                              "intercept": self.intercept})
        spark.createDataFrame([(payload,)], "model string").coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark, path: str) -> "LinearModel":
        payload = json.loads(spark.read.json(path).first()["model"])
        return cls(payload["features"], payload["coefficients"], payload["intercept"])


def _centred_cross_products(features: list[str], label: str, mu: list[float], my: float):
    """Per-partition X'X and X'y of the centred design, computed with numpy on Arrow batches."""
    k = len(features)
    mu_arr = np.asarray(mu, dtype=float)

    def partial(batches):
        import pandas as pd

        xtx, xty, n = np.zeros((k, k)), np.zeros(k), 0
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float) - mu_arr
            y = pdf[label].to_numpy(dtype=float) - my
            xtx += x.T @ x
            xty += x.T @ y
            n += len(pdf)
        if n:
            yield pd.DataFrame({"values": [np.concatenate([xtx.ravel(), xty]).tolist()]})

    return partial


def fit_linear(train: DataFrame, features: list[str] = FEATURES, label: str = TARGET) -> LinearModel:
    """Least squares from centred normal equations; the minimum-norm solution if rank-deficient.

    Means come from one aggregation; each partition then reduces its rows
    to a (k + 1) x k block of cross-products, and the blocks are summed
    position by position.  Only the k x k system reaches the driver.
    """
    k = len(features)
    cols = [F.col(c).cast("double").alias(c) for c in features] + [F.col(label).cast("double").alias(label)]
    rows = train.select(*cols)
    means = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("my"),
                     *[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)]).first()
    if not means["n"]:
        raise ValueError("no training rows")
    mu = [means[f"m{i}"] for i in range(k)]
    partials = rows.mapInPandas(_centred_cross_products(features, label, mu, means["my"]), "values array<double>")
    sums = (
        partials.select(F.posexplode("values").alias("pos", "v"))
        .groupBy("pos").agg(F.sum("v").alias("v"))
        .collect()
    )
    flat = np.zeros(k * k + k)
    for r in sums:
        flat[r["pos"]] = r["v"]
    cxx, cxy = flat[: k * k].reshape(k, k), flat[k * k:]
    # Scale columns to unit diagonal so the rank cut is relative to each feature's spread.
    diag = np.diag(cxx)
    d = np.sqrt(np.where(diag > 0, diag, 1.0))
    scaled = cxx / np.outer(d, d)
    beta_s, *_ = np.linalg.lstsq(scaled, cxy / d, rcond=1e-12)
    beta = beta_s / d
    # Directions without effect on the rows, in the features' own units: free of them, the solution is the shortest.
    spread, directions = np.linalg.eigh(scaled)
    idle = directions[:, spread <= 1e-12 * spread.max()] / d[:, None]
    if idle.size:
        beta = beta - idle @ np.linalg.lstsq(idle, beta, rcond=None)[0]
    intercept = means["my"] - float(np.dot(beta, mu))
    return LinearModel(features, beta.tolist(), intercept)


class TreeModel:
    """An MLlib tree ensemble behind a vector assembler."""

    def __init__(self, kind: str, features: list[str], pipeline: PipelineModel):
        self.kind = kind
        self.features = list(features)
        self.pipeline = pipeline

    def predict(self, df: DataFrame) -> DataFrame:
        scored = self.pipeline.transform(df).drop("__features")
        return scored.withColumn(
            "prediction", F.when(_all_present(self.features), F.col("prediction"))
        )

    def importances(self) -> list[tuple[str, float]]:
        values = self.pipeline.stages[-1].featureImportances.toArray().tolist()
        return list(zip(self.features, values))

    def save(self, spark, path: str) -> None:
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        spark.createDataFrame([(self.kind, json.dumps(self.features))], "kind string, features string") \
            .coalesce(1).write.mode("overwrite").json(f"{path}/meta")

    @classmethod
    def load(cls, spark, path: str) -> "TreeModel":
        meta = spark.read.json(f"{path}/meta").first()
        return cls(meta["kind"], json.loads(meta["features"]), PipelineModel.load(f"{path}/pipeline"))


def _tree_pipeline(estimator, features: list[str]) -> Pipeline:
    assembler = VectorAssembler(inputCols=features, outputCol="__features", handleInvalid="keep")
    return Pipeline(stages=[assembler, estimator])


def fit_random_forest(train: DataFrame, features: list[str] = FEATURES, trees: int = 100, max_depth: int = 12,
                      seed: int = 42, label: str = TARGET) -> TreeModel:
    """Bootstrapped regression trees, every feature considered at each split, averaged.

    The result is an MLlib model: MLlib saves one of the same settings, fitted
    to rows that tell nothing, and loads it again with the grown trees.
    """
    rf = RandomForestRegressor(featuresCol="__features", labelCol=label, numTrees=trees, maxDepth=max_depth,
                               featureSubsetStrategy="all", bootstrap=True, subsamplingRate=1.0, seed=seed, maxBins=BINS)
    grown = grow_forest(train, features, label, trees, max_depth, seed)
    spark, path = train.sparkSession, work_dir(train.sparkSession, "forest")
    assembler, blank = _tree_pipeline(rf, features).fit(spark.range(64).select(*[F.lit(0.0).alias(c) for c in [*features, label]])).stages
    blank.save(path)
    grown.write.mode("overwrite").parquet(f"{path}/data")
    return TreeModel("random_forest", features, PipelineModel([assembler, RandomForestRegressionModel.load(path)]))


def _fit_boosted(kind: str, gbt: GBTRegressor, train: DataFrame, features: list[str], label: str) -> TreeModel:
    """Boosted trees of the estimator's settings, as an MLlib model.

    MLlib saves a model of one tree, fitted to rows that tell nothing, and
    loads it again with all grown trees in its place.
    """
    rounds, rate = gbt.getMaxIter(), gbt.getStepSize()
    grown = grow_boosted(train, features, label, rounds, rate, gbt.getMaxDepth(), gbt.getMinInstancesPerNode())
    spark, path = train.sparkSession, work_dir(train.sparkSession, "boosted")
    nothing = spark.range(64).select(*[F.lit(0.0).alias(c) for c in [*features, label]])
    assembler, blank = _tree_pipeline(gbt.copy({gbt.maxIter: 1}), features).fit(nothing).stages
    blank.save(f"{path}/blank")
    settings = F.regexp_replace("value", r'"(maxIter|numTrees)":1\b', f'"$1":{rounds}')
    spark.read.text(f"{path}/blank/metadata").select(settings).write.text(f"{path}/grown/metadata")
    weight = F.when(F.col("id") == 0, 1.0).otherwise(rate)
    one = spark.read.parquet(f"{path}/blank/treesMetadata")  # a tree's number, settings and weight
    trees = one.crossJoin(spark.range(rounds)).select(F.col("id").cast("int"), one.columns[1], weight).toDF(*one.columns)
    trees.write.parquet(f"{path}/grown/treesMetadata")
    grown.write.parquet(f"{path}/grown/data")
    return TreeModel(kind, features, PipelineModel([assembler, GBTRegressionModel.load(f"{path}/grown")]))


def fit_boosted_shallow(train: DataFrame, features: list[str] = FEATURES, rounds: int = 100, seed: int = 42,
                        label: str = TARGET) -> TreeModel:
    """Gradient boosting, rate 0.1, trees of at most 16 leaves (depth 4) and 20 rows per leaf."""
    gbt = GBTRegressor(featuresCol="__features", labelCol=label, maxIter=rounds, stepSize=0.1, maxDepth=4,
                       minInstancesPerNode=20, lossType="squared", seed=seed, maxBins=BINS)
    return _fit_boosted("boosted_shallow", gbt, train, features, label)


def fit_boosted_deep(train: DataFrame, features: list[str] = FEATURES, rounds: int = 100, seed: int = 42,
                     label: str = TARGET) -> TreeModel:
    """Gradient boosting, rate 0.3, trees of depth 6."""
    gbt = GBTRegressor(featuresCol="__features", labelCol=label, maxIter=rounds, stepSize=0.3, maxDepth=6,
                       lossType="squared", seed=seed, maxBins=BINS)
    return _fit_boosted("boosted_deep", gbt, train, features, label)


def fit_model(name: str, train: DataFrame, features: list[str] = FEATURES):
    if name == "linear":
        return fit_linear(train, features)
    if name == "random_forest":
        return fit_random_forest(train, features)
    if name == "boosted_shallow":
        return fit_boosted_shallow(train, features)
    if name == "boosted_deep":
        return fit_boosted_deep(train, features)
    raise ValueError(f"unknown model {name!r}")


def fit_models(train: DataFrame, features: list[str] = FEATURES) -> dict:
    """All candidates by name, fitted side by side: the many short jobs of boosting alone would leave a cluster idle."""
    fit = inheritable_thread_target(train.sparkSession)(lambda name: fit_model(name, train, features))
    with ThreadPool(len(MODEL_NAMES)) as pool:
        return dict(zip(MODEL_NAMES, pool.map(fit, MODEL_NAMES, chunksize=1)))


def load_model(spark, path: str):
    kind = spark.read.text(f"{path}/KIND").first()["value"]
    if kind == "linear":
        return LinearModel.load(spark, f"{path}/model")
    return TreeModel.load(spark, f"{path}/model")


def save_model(spark, model, path: str) -> None:
    model.save(spark, f"{path}/model")
    spark.createDataFrame([(model.kind,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/KIND")


def predict(model, df: DataFrame) -> DataFrame:
    """Score a table with a fitted model (least squares or tree ensemble)."""
    return model.predict(df)


def regression_metrics(scored: DataFrame, label: str = TARGET, prediction: str = "prediction") -> DataFrame:
    """n, MAE, RMSE and R2 = 1 - SSE/SST (null when every label is equal)."""
    e = F.col(label) - F.col(prediction)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("sse"),
        (F.var_pop(F.col(label)) * F.count(F.lit(1))).alias("sst"),
    ).select(
        F.col("n").cast("bigint"), "mae", "rmse",
        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
    )


def mean_baseline_mae(train: DataFrame, test: DataFrame, label: str = TARGET) -> float | None:
    """MAE on the test rows of always predicting the training mean."""
    m = train.agg(F.avg(label)).first()[0]
    if m is None:
        return None
    return test.agg(F.avg(F.abs(F.col(label) - F.lit(m)))).first()[0]


def leaderboard(models: dict, test: DataFrame) -> DataFrame:
    """One metrics row per fitted model, sorted by MAE ascending (ties by name)."""
    spark = test.sparkSession
    rows = []
    for name, model in models.items():
        m = regression_metrics(model.predict(test)).first()
        rows.append((name, m["mae"], m["rmse"], m["r2"]))
    rows.sort(key=lambda r: (math.inf if r[1] is None else r[1], r[0]))
    return spark.createDataFrame(rows, "Model string, MAE double, RMSE double, R2 double").orderBy(
        F.col("MAE").asc_nulls_last(), F.col("Model")
    )
