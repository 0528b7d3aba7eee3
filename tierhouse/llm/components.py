"""Connected components of links, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.frames import settle


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); the component is its smallest node.

    Each round gives a node the smallest label among its neighbours and itself, then the label of that
    label, so labels travel twice as far in every round. Neighbours are combined before they are shuffled.
    Labels only ever fall, so the rounds end when their sum stays the same.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    ends = settle(both.union(links.select("a", "a")).union(links.select("b", "b")).distinct())
    labels = settle(ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")))
    before = None
    while True:
        total = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        before = total
        near = ends.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("component"))
        over = labels.select(F.col("node").alias("over"), F.col("component").alias("further"))
        labels = settle(
            near.join(over, F.col("component") == F.col("over")).select("node", F.least("component", "further").alias("component"))
        )
