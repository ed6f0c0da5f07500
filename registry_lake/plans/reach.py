"""Approximate pharmacy reach per pharmacy state, cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ sketches; 1% keeps every
# estimate well inside 5% of the exact distinct count.
SKETCH_RSD = 0.01


def approx_pharmacy_reach_by_state(pharmacies: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per non-NULL pharmacy state: exact contract rows and sketched distinct pharmacies and entities.

    Each sketch is a fixed-size buffer merged map-side, so a state holding most
    contracts costs no more memory than any other.
    """
    return pharmacies.filter(F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.approx_count_distinct("pharmacy_id", rsd).alias("approx_pharmacies"),
        F.approx_count_distinct("ce_id", rsd).alias("approx_entities"),
    )
