"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for all nodes of ``edges``.

    ``edges`` has the columns ``a`` and ``b``. Every node repeatedly takes the least component
    among its own, its neighbours' and that of the node its component is named after, so long
    chains shorten fast. Nodes and edges stay distributed; a hub's neighbours meet as partial minima.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct(), "edges")
    found = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component"))
    found = stored(found, "components")
    while True:
        near = both.join(found.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "component")
        far = found.select("node", F.col("component").alias("via")).join(found.select(F.col("node").alias("via"), "component"), "via").select("node", "component")
        moved = found.select("node", "component", F.col("component").alias("before")).unionByName(near.union(far).withColumn("before", F.lit(None).cast("long")))
        found = stored(moved.groupBy("node").agg(F.min("component").alias("component"), F.min("before").alias("before")), "components")
        if found.where("component != before").isEmpty():
            return found.select("node", "component")
