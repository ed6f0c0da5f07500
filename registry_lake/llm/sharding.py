"""Split a corpus into shards of near-equal bytes with a histogram sort.

Every document gets a 63-bit key: the upper bits come from a hash of its text,
the lower 24 from a hash of its id. Documents in key order are well mixed, equal
texts are neighbours, and even one huge group of copies can be cut anywhere.
Exact bytes below candidate boundaries are counted over all partitions; only the
key ranges that still hold a boundary are probed again, more finely, until every
boundary is within tolerance. Then the rows are exchanged once.
"""

from __future__ import annotations

import bisect
import math
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.llm.tables import ship_package, stored

KEY_BITS = 63
ID_BITS = 24
PROBES = 1 << 16
PART_BYTES = 128 << 20
MIN_PARTS = 4


def find_boundaries(sizes: DataFrame, shares: list[float], tolerances: list[float]) -> list[int]:
    """Keys that cut the rows (``key``, ``size``) at the given shares of all bytes.

    Each boundary is off by at most its tolerance (a share of all bytes), or by
    the rows of one single key if no finer cut exists.
    """
    bits = int(math.log2(PROBES))
    bins, low_bytes, width = None, {0: 0}, KEY_BITS
    cuts: dict[int, int] = {}
    total, wanted = None, dict(enumerate(shares))
    while wanted:
        step = max(1, min(bits - max(0, math.ceil(math.log2(len(low_bytes)))), width))
        finer = width - step
        probed = sizes if bins is None else sizes.filter(F.shiftright("key", width).isin(bins))
        rows = probed.groupBy(F.shiftright("key", finer).alias("bin")).agg(F.sum("size").alias("bytes")).collect()
        counts = sorted((r["bin"], r["bytes"]) for r in rows)
        if total is None:
            total = sum(n for _, n in counts)
        by_parent: dict[int, list[tuple[int, int]]] = {}
        for b, n in counts:
            by_parent.setdefault(b >> step, []).append((b, n))
        open_bins: dict[int, int] = {}
        for k, share in list(wanted.items()):
            target = share * total
            parent = max((p for p, below in low_bytes.items() if below <= target), key=lambda p: (low_bytes[p], p))
            children = by_parent.get(parent, [])
            if not children:
                cuts[k] = parent << width
                del wanted[k]
                continue
            below = list(accumulate((n for _, n in children), initial=low_bytes[parent]))
            i = min(max(bisect.bisect_right(below, target) - 1, 0), len(children) - 1)
            left, right = target - below[i], below[i + 1] - target
            if min(abs(left), abs(right)) <= tolerances[k] * total or finer == 0:
                cuts[k] = (children[i][0] + (abs(right) < abs(left))) << finer
                del wanted[k]
            else:
                open_bins[children[i][0]] = below[i]
        bins, low_bytes, width = sorted(open_bins), open_bins, finer
    return [cuts[k] for k in range(len(shares))]


def shard_by_bytes(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 16, tolerance: float = 0.001
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row.

    ``size`` is the text's UTF-8 length plus one (a null text counts as none).
    Shards hold near-equal sums of ``size``: each boundary is within ``tolerance``
    of a shard, or within one document. ``slot`` numbers a shard's rows from 0
    without gaps. Repeated rows each get a slot. Columns of ``df`` with one of
    the three names are replaced.
    """
    spark = df.sparkSession
    ship_package(spark)
    text_key = F.shiftrightunsigned(F.xxhash64(text_col), 1).bitwiseAND(F.lit(-(1 << ID_BITS)))
    id_key = F.xxhash64(F.col(id_col), F.lit("id")).bitwiseAND(F.lit((1 << ID_BITS) - 1))
    keyed = df.drop("size", "shard", "slot").withColumns({
        "_key": text_key.bitwiseOR(id_key),
        "size": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1,
    })
    sizes = stored(keyed.select(F.col("_key").alias("key"), "size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    parts = max(MIN_PARTS, math.ceil(total / shards / PART_BYTES))
    cells = shards * parts
    boundaries = np.array(find_boundaries(
        sizes, [k / cells for k in range(1, cells)], [(tolerance if k % parts == 0 else 0.1 / parts) / shards for k in range(1, cells)]
    ) if total else [0] * (cells - 1), dtype=np.int64)
    boundaries = np.maximum.accumulate(boundaries)

    @F.pandas_udf("int")
    def cell_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(boundaries, key.to_numpy(), side="right").astype("int32"))

    counts = dict(sizes.groupBy(cell_of("key").alias("cell")).count().collect())
    offsets, before = [], 0
    for cell in range(cells):
        before = 0 if cell % parts == 0 else before
        offsets.append((cell, cell // parts, before))
        before += counts.get(cell, 0)
    places = spark.createDataFrame(offsets, "_cell int, shard int, _before long")
    order = Window.partitionBy("_cell").orderBy("_key", F.col(id_col))
    return (
        keyed.withColumn("_cell", cell_of("_key"))
        .withColumn("_row", F.row_number().over(order))
        .join(F.broadcast(places), "_cell")
        .withColumn("slot", F.col("_before") + F.col("_row") - 1)
        .drop("_key", "_cell", "_row", "_before")
    )
