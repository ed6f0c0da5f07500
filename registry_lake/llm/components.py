"""Connected components of a graph held as an edge table: a distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.tables import stored


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The columns ``node`` and ``component``: the smallest node reachable over the links.

    Only nodes of links between two different nodes appear. Large-star and
    small-star steps alternate until nothing changes: each node's neighbours are
    re-linked to the smallest of them, which halves distances and never makes more
    links than there were. A node with very many links costs no more than its rows.
    """
    links = stored(
        links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    mark = _fingerprint(links)
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = both.filter("other > node").join(least, "node").select(
            F.col("other").alias("high"), F.least("node", "least").alias("low")
        ).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(
            F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("least").alias("low")
        ).distinct()
        links = stored(small)
        before, mark = mark, _fingerprint(links)
        if mark == before:
            break
    return links.select(F.explode(F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("component")),
        F.struct(F.col("low").alias("node"), F.col("low").alias("component")),
    )).alias("_")).select("_.*").distinct()
