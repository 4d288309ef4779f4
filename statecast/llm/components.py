"""Connected components of links that stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statecast.storage import stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``); the component is its least node.

    In each round a node takes the least component among its neighbours and then that component's own,
    so the number of rounds grows with the logarithm of the longest path. Links to null or of
    a node with itself join nothing.
    """
    both = links.filter("a is not null and b is not null")
    both = stage_table(both.select("a", "b").union(both.select("b", "a")).distinct(), "links")
    labels = stage_table(
        both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels"
    )
    while True:
        seen = both.join(labels.select(F.col("node").alias("b"), "component"), "b")
        near = seen.groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearest = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        above = labels.select(F.col("node").alias("next"), F.col("component").alias("above"))
        changed = nearest.join(above, "next").select(
            "node", F.least("next", "above").alias("component"), (F.col("component") != F.least("next", "above")).alias("new")
        )
        step = stage_table(changed, "labels")
        labels = step.drop("new")
        if step.filter("new").isEmpty():
            return labels
