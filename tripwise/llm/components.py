"""Connected components of a table of links, by smallest labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.session import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for all nodes of the links ``a``, ``b``.

    Each round a node takes the smallest label among its neighbours and then
    its label's own label, so chains shrink by half and more.  Rounds end
    when no label changes.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        heard = edges.join(labels, edges["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("heard"))
        nearer = labels.join(heard, "node").select("node", F.col("component").alias("before"), F.least("component", "heard").alias("via"))
        further = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        moved = stored(nearer.join(further, "via").select("node", F.col("beyond").alias("component"), (F.col("beyond") < F.col("before")).alias("changed")), "labels")
        labels = moved.drop("changed")
        if moved.filter("changed").isEmpty():
            return labels
