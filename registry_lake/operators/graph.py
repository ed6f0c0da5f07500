"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.session import shared_root


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked ``node`` with its ``component``, the smallest node it can reach.

    Every node points to a smaller or equal one, at first to itself. In each round a
    node, and the node it points to, take the smallest node that a neighbour reaches in
    two steps, and each node skips a step of its own way. Long chains therefore take
    few rounds. Rows stay one a node and one a link and direction, minima are combined
    before each shuffle, and Spark splits the joins of a node with very many links.
    Links with a null end are left out; repeated ones don't matter.
    """
    shared_root(links.sparkSession)
    ends = links.select(F.col(a).alias("node"), F.col(b).alias("other")).dropna()
    both = ends.union(ends.select("other", "node")).distinct().checkpoint()
    points = both.select("node", F.col("node").alias("to")).distinct()
    while True:
        far = points.join(points.select(F.col("node").alias("to"), F.col("to").alias("reach")), "to")
        near = both.join(far.select(F.col("node").alias("other"), "reach"), "other").groupBy("node").agg(F.min("reach").alias("least"))
        offers = far.join(near, "node").select(F.inline(F.array(
            F.struct(F.col("node"), F.least("reach", "least").alias("to"), F.col("to").alias("was")),
            F.struct(F.col("to").alias("node"), F.col("least").alias("to"), F.lit(None).cast(both.schema["node"].dataType).alias("was")),
        )))
        moved = offers.groupBy("node").agg(F.min("to").alias("to"), F.max("was").alias("was")).checkpoint()
        points = moved.select("node", "to")
        if moved.filter("to <> was").limit(1).count() == 0:
            return points.withColumnRenamed("to", "component")
