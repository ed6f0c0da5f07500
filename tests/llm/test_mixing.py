"""Source mixes against targets worked out one source at a time, and documents sorted by hash."""

import re

from pyspark.sql import functions as F

from registry_lake.llm.mixing import count_words, mix_sources


def shared_out(sizes, weights, share, repeats):
    """Targets by source: what exceeds a source's limit is dealt again to those below theirs."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 and open_:
        part, total = left, sum(weight[s] for s in open_)
        for s in list(open_):
            more = min(part * weight[s] / total, repeats * sizes[s] - target[s])
            target[s] += more
            left -= more
            if target[s] >= repeats * sizes[s] - 1e-9:
                open_.remove(s)
    return target


def test_mix_comes_near_the_targets(spark):
    # Made-up documents: one source holds a third of all, one has a single long document, one only empty ones.
    rows = [(i, "big" if i % 3 == 0 else None if i % 3 == 1 else f"s{i % 7}", i * 7919 % 97) for i in range(3000)]
    rows += [(5000, "long", 4000), (5001, "none", 0), (5002, "none", None), (5003, "Z", 5), (5004, "é", 5), (5005, "\U0001f600", 5)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("target", F.lit("old"))
    got = mix_sources(df.repartition(7), [3, 1, 2]).collect()
    assert len(got) == len(rows)
    sizes, taken, longest = {}, {}, {}
    for r in got:
        size = r["size"] or 0
        sizes[r.source] = sizes.get(r.source, 0) + size
        taken[r.source] = taken.get(r.source, 0) + size * r.often
        longest[r.source] = max(longest.get(r.source, 0), size)
        assert 0 <= r.often <= 2
    want = shared_out(sizes, [3, 1, 2], 1.5, 2)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6
    assert all(abs(taken[s] - want[s]) <= longest[s] / 2 + 1e-6 for s in want)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(df.repartition(3), [3, 1, 2]).collect()))


def test_larger_budgets_keep_what_smaller_ones_take(spark):
    df = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), (F.col("id") % 13).alias("size"))
    few, more = ({r.doc_id for r in mix_sources(df, [1], share).filter("often > 0").collect()} for share in (0.3, 0.6))
    assert few < more


def test_mix_of_nothing(spark):
    df = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mix_sources(df, [1]).collect() == []
    assert [r.often for r in mix_sources(spark.createDataFrame([(1, None, 0)], df.schema), [1]).collect()] == [0]


def test_word_counts(spark):
    texts = ["", None, " a\tb\n\x0bc\x0c\rd ", "no break one\x1ftwo", "x" * 100_000 + " y"]
    got = [r[1] for r in spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i").select("i", count_words(F.col("t"))).collect()]
    assert got == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
