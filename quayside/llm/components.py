"""Connected components of a graph of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``); a component is its smallest node.

    Each round every node takes the smallest component among its neighbours and then the
    component of that node, so chains halve: rounds grow with the logarithm of their length.
    """
    both = staged(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .where("a != b").distinct(), "links")
    labels = staged(both.groupBy("a").agg(F.min("b").alias("b"))
                    .select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "components")
    while True:
        near = (both.join(labels, both["b"] == labels["node"])
                .groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("component"))
        ahead = labels.select(F.col("node").alias("component"), F.col("component").alias("ahead"))
        moved = staged(lower.join(ahead, "component", "left").select(
            "node", "was", F.least("component", "ahead").alias("component")), "components")
        labels = moved.drop("was")
        if moved.where("component != was").isEmpty():
            return labels
