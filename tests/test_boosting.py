"""Gradient boosting: MLlib's trees where every value has a bin, and the same ones however a table is dealt out."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tripwise.operators import modeling

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows with few values per feature and labels that no two splits explain equally well."""
    return spark.range(4000).selectExpr("id", "double(id * 7 % 53) AS a", "int(id % 5) AS b", "double(id * 3 % 61) AS c").withColumn(
        "ATD", F.expr("a * b + if(c > 40, 100, 0) - sqrt(id % 97) * 3")).repartition(3, "id").localCheckpoint()


def predictions(model, rows) -> list:
    return [r[0] for r in model.predict(rows).orderBy("id").select("prediction").collect()]


@pytest.mark.parametrize("fit, rate, depth, least", [(modeling.fit_boosted_shallow, 0.1, 4, 20), (modeling.fit_boosted_deep, 0.3, 6, 1)])
def test_trees_equal_those_of_mllib(rows, fit, rate, depth, least):
    gbt = GBTRegressor(featuresCol="__features", labelCol="ATD", maxIter=4, stepSize=rate, maxDepth=depth, minInstancesPerNode=least, maxBins=64)
    expected = modeling.TreeModel("boosted", FEATURES, modeling._tree_pipeline(gbt, FEATURES).fit(rows))
    found = fit(rows, FEATURES, rounds=4)
    assert predictions(found, rows) == pytest.approx(predictions(expected, rows), abs=1e-3)
    assert [x for _, x in found.importances()] == pytest.approx([x for _, x in expected.importances()], abs=1e-6)
    ours, theirs = found.pipeline.stages[-1], expected.pipeline.stages[-1]
    assert (ours.getNumTrees, ours.treeWeights, ours.getMaxIter()) == (4, theirs.treeWeights, 4)


def test_equal_labels_need_no_split(rows):
    model = modeling.fit_boosted_shallow(rows.withColumn("ATD", F.lit(0.0)), FEATURES, rounds=2)
    assert set(predictions(model, rows)) == {0.0}
