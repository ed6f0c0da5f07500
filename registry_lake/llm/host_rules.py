"""Quality rules judged per host.

Every document is measured by simple text rules. A host's failure rate is shrunk
towards the rate of all hosts with a beta prior fitted to the hosts themselves,
so a host with few documents is not condemned by one or two of them. Documents
of hosts whose shrunken rate is too high are dropped with their host.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.joins import small_side
from registry_lake.llm.tables import ship_package, stored
from registry_lake.llm.text_arrays import WHITE_SPACE, byte_mask, hash_words, text_slices, windows

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    seen, repeated = set(), 0
    for line in lines:
        if line in seen:
            repeated += bool(line.strip(WHITE_SPACE))
        seen.add(line)
    return repeated


def _repeated_words(words: np.ndarray, size: int = 3) -> int:
    """Words covered by windows of ``size`` words that occur more than once in the text."""
    runs = windows(words, size)
    if len(runs) < 2:
        return 0
    order = np.argsort(runs)
    same = np.diff(runs[order]) == 0
    if not same.any():
        return 0
    twice = np.zeros(len(runs), dtype=bool)
    twice[order[:-1][same]] = True
    twice[order[1:][same]] = True
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    at = np.flatnonzero(twice)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + size, -1)
    return int((np.cumsum(covered[:-1]) > 0).sum())


def measure_texts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The measures of every text, as arrays."""
    words = hash_words(texts)
    joined = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])[:-1])).astype(np.int64)
    char_start = ~byte_mask(WHITE_SPACE) & ~byte_mask(bytes(range(0x80, 0xC0)))
    total = lambda table: np.add.reduceat(table[joined].astype(np.int64), starts)
    return {
        "n_words": np.diff(words.first),
        "word_chars": total(char_start),
        "n_symbols": total(byte_mask(SYMBOLS)),
        "n_dup_lines": np.array([_repeated_lines(t) for t in texts], dtype=np.int64),
        "n_repeat_words": np.array(
            [_repeated_words(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])], dtype=np.int64
        ),
    }


def measure_documents(df: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and the measures of every row's whole text."""
    ship_package(df.sparkSession)
    schema = df.select(*keep).schema
    for name in MEASURES:
        schema = schema.add(name, "long", False)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "_text"):
            found = measure_texts(texts)
            columns = [batch.column(i) for i in range(len(keep))] + [pa.array(found[m]) for m in MEASURES]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, *MEASURES])

    return df.select(*keep, F.col(text_col).alias("_text")).mapInArrow(measured, schema)


def judge_by_host(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_failing: float = 0.5
) -> DataFrame:
    """One row per input row: id, host, measures, ``base_failed``, ``host_rate`` and ``kept``.

    A document fails by itself (``base_failed``) with under 50 words or when more
    than half of its words repeat. For its host's rate it also counts as failed
    when it has more than one symbol per ten characters of words or at least ten
    repeated lines. A host is rejected when its shrunken failure rate exceeds
    ``max_failing``. A null host is a group of its own and is never rejected.
    Repeated rows each count and stay.
    """
    measured = measure_documents(df, [id_col, host_col], text_col).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    measured = stored(measured)
    failed = F.col("base_failed") | (10 * F.col("n_symbols") > F.col("word_chars")) | (F.col("n_dup_lines") >= 10)
    hosts = measured.groupBy(host_col).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(failed.cast("long")).alias("_failed")
    )
    sums = hosts.agg(
        F.count(F.lit(1)).alias("hosts"), F.sum("_n").alias("n"), F.sum("_failed").alias("failed"),
        F.sum(F.col("_failed") * F.col("_failed") / F.col("_n")).alias("squares"),
        F.sum(F.col("_n").cast("double") * F.col("_n")).alias("n_squares"),
    ).first()
    mean, strength = fit_beta(**{k: v or 0 for k, v in sums.asDict().items()})
    rates = hosts.filter(F.col(host_col).isNotNull()).select(
        F.col(host_col).alias("_host"), ((F.col("_failed") + mean * strength) / (F.col("_n") + strength)).alias("host_rate")
    )
    return (
        measured.join(small_side(rates), F.col(host_col) == F.col("_host"), "left")
        .drop("_host")
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_failing))
    )


def fit_beta(hosts: int, n: int, failed: int, squares: float, n_squares: float) -> tuple[float, float]:
    """Mean and strength (pseudo-documents) of the beta prior, by the method of moments.

    ``squares`` is the sum of failed² / n over hosts, ``n_squares`` that of n². When
    hosts differ no more than chance allows, the prior is as strong as all documents.
    """
    if not n:
        return 0.0, 1.0
    mean = failed / n
    spread, noise = squares - n * mean * mean, mean * (1 - mean)
    scale = n - n_squares / n
    between = (spread - (hosts - 1) * noise) / scale if scale > 0 else 0.0
    strength = noise / between - 1 if between > 0 else float(n)
    return mean, min(max(strength, 1.0), float(n))
