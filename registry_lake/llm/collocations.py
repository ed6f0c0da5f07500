"""Find phrases whose words occur together more often than by chance, with dynamic itemset counting.

The corpus is split into shards, which are read in a circle. A phrase is counted from
the first shard after both of its subphrases (without its last, and without its first
word) have reached the threshold, and for exactly one full circle, so its count is
exact. Lengths are thus counted side by side, and phrases that can't be frequent are
hardly ever counted.

Tasks learn from a table of fixed size at which step a subphrase has reached the
threshold. Phrases share its slots by hash. A shared slot can only lead to phrases
being counted needlessly; with a very large vocabulary that costs time, but no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.llm.joins import small_side
from registry_lake.llm.tables import Scratch, freed_shuffles, ship_package, stored
from registry_lake.llm.text_arrays import mix, text_slices

SHARDS = 4
SLOT_BITS = 22
NOT_YET = 255
WORD_GAPS, PIECE_ENDS = b" \t", b".,;:!?\n\x0b\x0c\r"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_KINDS = np.zeros(256, dtype=np.int8)
_KINDS[list(WORD_GAPS)], _KINDS[list(PIECE_ENDS)] = 1, 2
_STEP = np.uint64(0x9E3779B97F4A7C15)


def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as word numbers, some megabytes of one language at a time, so that they are split only once.

    ``codes`` holds twice each word's place in ``words``, plus one where a new piece of text begins.
    """
    shard = TaskContext.get().partitionId()
    for batch, all_texts in text_slices(batches, "text"):
        langs = batch.column("lang").to_pylist()
        for lang in sorted(set(langs)):
            texts = [t for t, own in zip(all_texts, langs) if own == lang]
            data = np.frombuffer((b"\n".join(texts) + b"\n").translate(_LOWER), dtype=np.uint8)
            kinds = _KINDS[data]
            inside = kinds == 0
            edges = np.flatnonzero(np.diff(np.concatenate(([False], inside)).view(np.int8)))
            starts, ends = edges[0::2], edges[1::2]
            if not len(starts):
                continue
            offsets = np.concatenate(([0], np.cumsum(ends - starts)))
            coded = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
            words = coded.dictionary.to_pylist()
            opens = np.diff(np.cumsum(kinds == 2)[starts], prepend=-1) > 0
            codes = coded.indices.to_numpy() * 2 + opens
            hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
            yield pa.record_batch({
                "shard": pa.array([shard % SHARDS], pa.int32()), "lang": [lang], "words": [" ".join(words)],
                "hashes": pa.array([hashes.tobytes()], pa.binary()), "codes": pa.array([codes.astype(np.int32).tobytes()], pa.binary()),
            })
        shard += 1


class Phrases:
    """The words of some texts in one language, in order."""

    def __init__(self, lang: str, words: pa.Scalar, hashes: pa.Scalar, codes: pa.Scalar):
        self.lang, self.joined = lang, words
        numbers = np.frombuffer(codes.as_buffer(), dtype=np.int32)
        self.ids, self.opens = (numbers >> 1).astype(np.int64), (numbers & 1).astype(bool)
        self.hashes = np.frombuffer(hashes.as_buffer(), dtype=np.uint64)[self.ids]
        self.seed = pd.util.hash_array(np.array([lang], dtype=object), categorize=False)[0]

    @cached_property
    def words(self) -> pa.Array:
        return pc.split_pattern(pa.array([self.joined.as_py()], pa.large_string()), " ").flatten()

    def counts(self, starts: np.ndarray, n: int, slots: np.ndarray) -> pa.RecordBatch:
        """How often each different phrase of ``n`` words occurs at the given places, with its slot."""
        codes = self.ids[starts]
        for k in range(1, n):
            codes = pd.factorize(codes * (1 << 31) + self.ids[starts + k])[0]
        codes, different = pd.factorize(codes)
        first = np.empty(len(different), dtype=np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        parts = [self.words.take(pa.array(self.ids[starts[first] + k])) for k in range(n)]
        phrases = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if n > 1 else parts[0]
        size = len(different)
        return pa.record_batch([
            pa.array([self.lang] * size, pa.string()), pa.array(np.full(size, n, dtype=np.int32)), phrases.cast(pa.string()),
            pa.array(slots[first]), pa.array(np.bincount(codes, minlength=size).astype(np.int64)),
        ], ["lang", "words", "phrase", "slot", "times"])

    def active(self, ready: np.ndarray, step: int, longest: int) -> Iterator[pa.RecordBatch]:
        """Counts of all phrases that are due at ``step``."""
        total = len(self.ids)
        keys = self.hashes ^ self.seed
        slots = _slots(keys)
        if step < SHARDS and total:
            yield self.counts(np.arange(total), 1, slots)
        starts, since = np.arange(total), ready[slots]
        for n in range(2, longest + 1):
            # Phrases whose two subphrases start next to each other and have both reached the threshold.
            both = (np.diff(starts) == 1) & (since[:-1] < NOT_YET) & (since[1:] < NOT_YET)
            if n == 2:
                both &= ~self.opens[1:]
            left = np.flatnonzero(both)
            if not len(left):
                break
            since = np.maximum(since[left], since[left + 1])
            starts, keys = starts[left], keys[left]
            keys = keys * _STEP + self.hashes[starts + n - 1]
            slots = _slots(keys)
            due = np.flatnonzero(since.astype(np.int16) + SHARDS > step)
            if len(due):
                yield self.counts(starts[due], n, slots[due])
            since = np.maximum(since, ready[slots])


def _slots(keys: np.ndarray) -> np.ndarray:
    return (mix(keys) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def _frequent(steps: list[DataFrame], threshold: int) -> DataFrame:
    """Phrases that the given steps have counted ``threshold`` times or more.

    As a phrase is counted in no more steps than there are shards, one of them alone
    must hold its share of the threshold. Only the slots of such phrases are added up.
    """
    counts = steps[0]
    for more in steps[1:]:
        counts = counts.union(more)
    likely = counts.filter(F.col("times") * SHARDS >= threshold).select("slot").distinct()
    kept = counts.join(F.broadcast(likely), "slot", "left_semi")  # no more rows than there are slots
    sums = kept.groupBy("lang", "words", "phrase", "slot").agg(F.sum("times").alias("times"))
    return sums.filter(F.col("times") >= threshold)


def count_phrases(df: DataFrame, scratch: Scratch, threshold: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all frequent phrases and words, and how many words each language has.

    The first result has the columns ``lang``, ``words``, ``phrase`` and ``times``, the
    second ``lang`` and ``n``. ``df`` has the columns ``lang`` and ``text``.
    """
    spark = df.sparkSession
    encoded = df.select("lang", "text").mapInArrow(encode_texts, "shard int, lang string, words string, hashes binary, codes binary")
    # Values of a megabyte hardly ever repeat: looking for repeats would take longer than all the rest.
    plain = {"parquet.enable.dictionary": "false", "parquet.page.size.row.check.min": "1"}
    shards = scratch.write(encoded, "shards", by="shard", compression="zstd", **plain)
    ready = np.full(1 << SLOT_BITS, NOT_YET, dtype=np.uint8)
    step, last_change, steps = 0, 0, []
    while step < last_change + SHARDS:
        table = spark.sparkContext.broadcast(ready)

        def count(batches: Iterator[pa.RecordBatch], step: int = step, table=table) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lang, *encoded in zip(batch.column("lang").to_pylist(), *batch.columns[1:]):
                    yield from Phrases(lang, *encoded).active(table.value, step, longest)

        found = shards.filter(F.col("shard") == step % SHARDS).select("lang", "words", "hashes", "codes").mapInArrow(
            count, "lang string, words int, phrase string, slot int, times long"
        )
        steps.append(scratch.write(found.groupBy("lang", "words", "phrase", "slot").agg(F.sum("times").alias("times")), f"step-{step}", compression="zstd"))
        table.unpersist()
        with freed_shuffles(spark):
            # At most as many rows as the table has slots.
            slots = _frequent(steps[-SHARDS:], threshold).filter(F.col("words") < longest).select("slot").distinct().toPandas()["slot"].to_numpy()
        slots = slots[ready[slots] == NOT_YET]
        step += 1
        if len(slots):
            ready, last_change = ready.copy(), step
            ready[slots] = step
    words = steps[0]
    for more in steps[1:SHARDS]:
        words = words.union(more)
    return _frequent(steps, threshold).drop("slot"), words.filter("words = 1").groupBy("lang").agg(F.sum("times").alias("n"))


def score_phrases(frequent: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with the counts ``l`` and ``r`` of the two parts into which it falls most easily, and its ``score``.

    The score is a thousand times how often the parts occur together, compared with
    what their own counts let expect.
    """
    phrases = frequent.filter("words > 1").withColumnRenamed("times", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).withColumns({
        "first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - words)"),
    })
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(small_side(frequent.select("lang", F.col("phrase").alias(part), F.col("times").alias(count))), ["lang", part])
    exact = lambda c: f"cast({c} as decimal(19,0))"
    score = F.expr(f"({exact('1000 * a')} * {exact('n')}) div ({exact('l')} * {exact('r')})")
    scored = cuts.join(small_side(totals), "lang").withColumn("score", score)
    weakest = scored.groupBy("lang", "words", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "words", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(
    df: DataFrame, text_col: str = "text", lang_col: str = "lang", threshold: int = 100, longest: int = 5, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase has 2 to ``longest`` words, without punctuation or a line's end between
    them, and occurs ``a`` times, at least ``threshold`` (overlaps count). One that never
    occurs but inside the same longer phrase is left out. Ties in score go to the more
    frequent phrase, then to the first by code point. Null texts count as empty; a
    null language is ``und``. Repeated rows count each time. Other columns are not used.
    """
    spark = df.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "collocations")
    docs = df.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text")).filter("text <> ''")
    frequent, words = (stored(found) for found in count_phrases(docs, scratch, threshold, longest))
    scratch.remove()

    # A phrase is never rarer than a longer one around it, so those of one more word decide.
    around = frequent.filter("words > 2").select("lang", "times", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)")
    )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("times").alias("around"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    own = score_phrases(frequent, words).join(around, ["lang", "phrase"], "left").filter("around is null or around < a")
    return own.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
