"""Random forests: the same trees however a table is dealt out, and however their nodes are split."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwise.operators import modeling

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows with whole numbers as labels, so that sums are exact in any order."""
    return spark.range(3000).selectExpr("id", "double(id * 7 % 101) AS a", "int(id % 5) AS b", "double(id * 3 % 997) AS c").withColumn(
        "ATD", F.expr("a * b + if(c > 400, 100, 0) - id % 3")).repartition(3, "id")


def predictions(model, rows) -> list:
    return [r[0] for r in model.predict(rows).orderBy("id").select("prediction").collect()]


def test_partitions_do_not_change_the_forest(rows):
    fit = [modeling.fit_random_forest(x, FEATURES, trees=4, max_depth=7) for x in (rows, rows.repartition(5, "c").sortWithinPartitions("a"))]
    assert predictions(fit[0], rows) == predictions(fit[1], rows)


def test_a_tree_without_draws_predicts_the_mean(rows):
    few = rows.limit(1)
    model = modeling.fit_random_forest(few, FEATURES, trees=20, max_depth=3)
    assert predictions(model, few) == pytest.approx([few.first()["ATD"]])
