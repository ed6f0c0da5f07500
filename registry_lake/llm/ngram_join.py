"""Link documents whose sets of word n-grams are nearly equal.

Copies with the same set count as one. Sets that could be similar are brought
together by min-hash bands; with the chosen numbers a similar pair is missed with
a probability under one in a billion. Bands only decide which sets meet: inside
each group of candidates an exact prefix-tree join finds the links. No pairs are
written out, so a group of copies costs no more than its documents. A group too
large for one task is cut into slices that meet pairwise where they still can
hold new links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registry_lake.llm.components import components
from registry_lake.llm.prefix_tree import similar_groups
from registry_lake.llm.tables import ship_package, stored
from registry_lake.llm.text_arrays import hash_words, mix, text_slices, windows

MISSED = 1e-9
MOST_HASHES = 320
SLICE_NGRAMS = 2_000_000


def ngram_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """Each text's sorted set of word n-gram hashes; a shorter text is one n-gram."""
    words = hash_words(texts, lower=True)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        sets.append(np.unique(windows(words.hashes[a:b], min(n, max(1, b - a)))))
    return sets


def set_key(ngrams: np.ndarray) -> int:
    """A 64-bit identity of a set."""
    return int(mix(np.array([mix(ngrams).sum(dtype=np.uint64)], dtype=np.uint64) + np.uint64(len(ngrams))).view(np.int64)[0])


def band_shape(percent: int) -> tuple[int, int]:
    """Bands and rows per band: the longest rows that keep misses under ``MISSED`` and hashes under ``MOST_HASHES``."""
    best = None
    for rows in range(1, 33):
        chance = (percent / 100) ** rows
        bands = 1 if chance == 1 else math.ceil(math.log(MISSED) / math.log(1 - chance))
        if best is None or rows * bands <= MOST_HASHES:
            best = (bands, rows)
    return best


def band_keys(ngrams: np.ndarray, bands: int, rows: int, factors: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of min-hashes."""
    low = np.full(bands * rows, 0xFFFFFFFF, dtype=np.uint32)
    short = (ngrams >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(low, (factors[:, None] * short[at: at + 1024]).min(axis=1), out=low)
    keys = np.arange(bands, dtype=np.uint64)
    for row in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + low[row::rows])
    return keys.view(np.int64)


def _signatures(df: DataFrame, id_col: str, text_col: str, n: int, percent: int) -> DataFrame:
    """Per row: id, set size, set key (null without words) and band keys (none for sets too small to differ)."""
    bands, rows = band_shape(percent)
    factors = np.random.default_rng(7).integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    schema = df.select(id_col).schema.add("n_shingles", "long").add("set_key", "long").add("bands", T.ArrayType(T.LongType()))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, text_col):
            sets = ngram_sets(texts, n)
            small = lambda s: len(s) * (100 - percent) < percent
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([[] if small(s) else band_keys(s, bands, rows, factors) for s in sets], pa.list_(pa.int64())),
            ], names=schema.names)

    return df.select(id_col, text_col).mapInArrow(sign, schema)


def _links_within(members: DataFrame, docs: DataFrame, keys: list[str], n: int, percent: int) -> DataFrame:
    """Links (``set_key``, ``first``) between the sets that share ``keys``."""

    def link(group: pd.DataFrame) -> pd.DataFrame:
        sets, found = [], []
        for key, own in group.sort_values("set_key").groupby("set_key", sort=False)["_text"]:
            # An id that several texts share brings texts of other sets along.
            for ngrams in ngram_sets([(t or "").encode() for t in own.unique()], n):
                if len(ngrams) and set_key(ngrams) == key:
                    sets.append(ngrams)
                    found.append(key)
                    break
        found = np.array(found, dtype=np.int64)
        return pd.DataFrame({"set_key": found, "first": found[similar_groups(sets, percent)] if sets else found})

    return members.join(docs, F.col("_id").eqNullSafe(F.col("_doc"))).select(*keys, "set_key", "_text").groupBy(*keys).applyInPandas(
        link, "set_key long, first long"
    )


def link_documents(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80, slice_ngrams: int = SLICE_NGRAMS
) -> DataFrame:
    """One row per input row: id, ``n_shingles`` and ``component_id``.

    Words are runs without ASCII white space, A-Z lower-cased. Two documents link
    when their sets share at least ``percent`` per cent of their union; a component
    holds all documents that links connect, and its id is its smallest document
    id. A text with fewer than ``n`` words is one n-gram. Null texts and texts
    without words link with nothing and keep their own id. Repeated rows link
    with each other.
    """
    ship_package(df.sparkSession)
    signed = stored(_signatures(df, id_col, text_col, n, percent))
    sets = signed.filter("set_key is not null").groupBy("set_key").agg(
        F.min(id_col).alias("_id"), F.count(F.lit(1)).alias("copies"), F.max("n_shingles").alias("n")
    )
    banded = signed.select("set_key", F.explode("bands").alias("band")).distinct()
    leads = banded.groupBy("band").agg(F.min("set_key").alias("lead"), F.max("set_key").alias("last")).filter("lead < last")
    blocks = components(banded.join(leads, "band").select("set_key", "lead"), "set_key", "lead")

    members = stored(sets.join(blocks, F.col("set_key") == F.col("node")).select("set_key", "_id", "copies", "n", F.col("component").alias("block")))
    shapes = members.groupBy("block").agg(
        F.ceil(F.sum("n") / slice_ngrams).alias("slices"), F.max_by("set_key", F.struct("copies", "set_key")).alias("hub")
    )
    placed = members.join(shapes, "block").withColumn("slice", F.pmod("set_key", "slices"))
    spread = placed.withColumn("slice", F.explode(
        F.when(F.col("set_key") == F.col("hub"), F.sequence(F.lit(0), F.col("slices") - 1)).otherwise(F.array("slice"))
    ))
    docs = df.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"))
    links = stored(_links_within(spread.select("block", "slice", "set_key", "_id"), docs, ["block", "slice"], n, percent))
    groups = components(links, "set_key", "first")
    if shapes.filter("slices > 1").limit(1).count():
        links = links.union(_links_across(placed.filter("slices > 1"), groups, docs, n, percent))
        groups = components(links, "set_key", "first")

    joined = sets.join(groups, F.col("set_key") == F.col("node"), "left").select("set_key", "_id", F.coalesce("component", "set_key").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("_id").alias("component_id"))
    named = joined.join(smallest, "component").select("set_key", "component_id")
    return signed.join(named, "set_key", "left").select(id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id"))


def _links_across(placed: DataFrame, groups: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Links between different slices of a block.

    Two slices need not meet when all their sets are already linked with the block's hub.
    """
    grouped = placed.join(groups, F.col("set_key") == F.col("node"), "left").withColumn("group", F.coalesce("component", "set_key"))
    hubs = grouped.filter("set_key = hub").select("block", F.col("group").alias("hub_group"))
    pure = grouped.join(hubs, "block").groupBy("block", "slice").agg(F.min(F.col("group") == F.col("hub_group")).alias("pure"))
    left, right = pure.toDF("block", "low", "pure_low"), pure.toDF("block", "high", "pure_high")
    pairs = left.join(right, "block").filter("low < high and not (pure_low and pure_high)")
    meeting = placed.join(pairs.select("block", "low", "high"), "block").filter("slice = low or slice = high")
    return _links_within(meeting.select("block", "low", "high", "set_key", "_id"), docs, ["block", "low", "high"], n, percent)
