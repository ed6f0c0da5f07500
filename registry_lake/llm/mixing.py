"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed hash. A source's budget becomes a threshold: documents
whose hash is below it are taken once more than the others. Sizes are summed by
source and hash bucket, which shows in what bucket the threshold lies; only that
bucket is split again, until a single document decides. A larger budget keeps all
that a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.llm.joins import small_side
from registry_lake.llm.tables import stored

HASH_BITS = 60
STEP_BITS = 12


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _numbered(sources: DataFrame) -> DataFrame:
    """Number the sources from 0 by code point, null last: ranges of them, then the rows of each."""
    order = F.col("source").asc_nulls_last()
    ranged = stored(sources.repartitionByRange(order).withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    parts = ranged.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(order))
    return ranged.withColumn("row", within).join(F.broadcast(parts), "part").withColumn("number", F.col("before") + F.col("row") - 1)


def source_targets(sizes: DataFrame, weights: list[float], share: float, repeats: int) -> DataFrame:
    """Each ``source`` of ``sizes`` with its ``source_size`` and its ``target``.

    The targets add up to ``share`` of all sizes and are in proportion to the weights,
    dealt out in turn. None exceeds ``repeats`` times its source's size: what is over is
    shared again among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = stored(_numbered(totals).select("source", "source_size", F.get(cycle, (F.col("number") % len(weights)).cast("int")).alias("weight")))
    most, level, capped = F.col("source_size") * repeats, 0.0, -1
    budget = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        full = F.col("weight") * level >= most
        now = weighed.agg(F.count_if(full).alias("n"), F.sum(F.when(full, most)).alias("used"), F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if now["n"] == capped or not now["open"]:
            break
        capped, level = now["n"], (budget - (now["used"] or 0)) / now["open"]
    return weighed.select("source", "source_size", F.least(most.cast("double"), F.col("weight") * level).alias("target"))


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source how often every document is taken (``rounds``), and the hash below which once more (``below``)."""
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    split = stored(targets.withColumn("rounds", rounds).withColumn("budget", F.col("target") - F.col("rounds") * F.col("source_size")))
    wanted = split.select(F.col("source").alias("of"), F.lit(0).cast("long").alias("bucket"), F.col("budget").alias("left")).filter("left > 0")
    bits, decided = HASH_BITS, None
    while bits > 0:
        finer = bits - STEP_BITS
        inside = (F.shiftright("hash", bits) == F.col("bucket")) & F.col("source").eqNullSafe(F.col("of"))
        bins = sizes.join(small_side(wanted), inside).groupBy("of", "left", F.shiftright("hash", finer).alias("bin")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")
        )
        # At most 4,096 bins a source.
        upto = F.sum("size").over(Window.partitionBy("of").orderBy("bin"))
        edges = bins.withColumn("short", F.col("left") - upto + F.col("size")).filter("short >= 0 and short < size")
        edges = stored(edges)
        final = edges if finer == 0 else edges.filter("rows = 1")
        near = final.select("of", (F.col("bin") + (2 * F.col("short") >= F.col("size")).cast("long")).alias("bin"))
        found = near.select("of", F.shiftleft("bin", finer).alias("below"))
        decided = found if decided is None else decided.union(found)
        wanted = edges.filter("rows > 1").select("of", F.col("bin").alias("bucket"), F.col("short").alias("left"))
        bits = finer if wanted.limit(1).count() else 0
    return split.join(decided, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "rounds", F.coalesce("below", F.lit(0)).alias("below")
    )


def mix_sources(
    df: DataFrame, weights: list[float], share: float = 1.5, repeats: int = 2,
    id_col: str = "doc_id", source_col: str = "source", size_col: str = "size",
) -> DataFrame:
    """Add to every row its ``source_size``, its source's ``target`` and how ``often`` the mix takes it.

    The sizes taken of a source come as near to its target as whole documents allow;
    the choice depends on ids alone, so reruns agree. A null source is a source of
    its own and comes last. A null size counts as 0. Rows with equal ids of one source
    are taken equally often. Columns of ``df`` with one of the three names are replaced.
    """
    df = df.drop("source_size", "target", "often")
    place = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("mix")), 64 - HASH_BITS)
    sizes = stored(df.select(F.col(source_col).alias("source"), place.alias("hash"), F.coalesce(size_col, F.lit(0)).cast("long").alias("size")))
    chosen = stored(_thresholds(sizes, source_targets(sizes, weights, share, repeats)))
    places = chosen.select(F.struct("source", "source_size", "target", "rounds", "below").alias("_mix"))
    often = F.col("_mix.rounds") + (place < F.col("_mix.below")).cast("long")
    return df.join(small_side(places), df[source_col].eqNullSafe(F.col("_mix.source")), "left").withColumns({
        "source_size": F.col("_mix.source_size"), "target": F.col("_mix.target"), "often": often,
    }).drop("_mix")
