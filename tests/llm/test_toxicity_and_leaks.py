"""Toxicity on held-out rows; benchmark passages against a plain edit distance."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from registry_lake.llm import queries as Q
from registry_lake.llm.decontamination import ItemFinder, edit_distance_within, find_items, plain
from registry_lake.llm.text_arrays import SLICE_BYTES, text_slices
from registry_lake.llm.toxicity import Model, fit_toxicity, score_texts, score_toxicity, text_features


def test_held_out_toxicity(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = Q.toxicity_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out").collect()
    toxic, clean = [r.score for r in rows if r.toxic], [r.score for r in rows if not r.toxic]
    above = np.searchsorted(np.sort(clean), toxic).mean() / len(clean)
    assert above > 0.95
    assert np.mean([s >= 0.7 for s in clean]) < 0.01 and np.mean([s >= 0.7 for s in toxic]) > 0.6


def test_scores_equal_sum_of_distinct_features():
    texts = [b"", b"One two, two ONE", b"a b c a b c", b"!!!", b"last"]
    table = np.random.default_rng(1).normal(size=1 << 20)
    want = [1 / (1 + np.exp(-(table[f].sum() + 0.5))) for f in text_features(texts)]
    assert np.allclose(score_texts(texts, table, 0.5), want)


def test_odd_toxicity_inputs(spark):
    # Made-up texts and labels.
    docs = spark.createDataFrame([(1, "bad bad word", 9.0), (2, None, 1.0), (None, "", 2.0), (1, "bad bad word", 9.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1), (1, 0)], "doc_id long, toxic int")
    rows = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    nothing = fit_toxicity(docs.limit(0), labels)
    assert {r.score for r in score_toxicity(docs, nothing).collect()} == {0.5}
    assert isinstance(nothing, Model)


def slow_distance(pattern, text):
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for char in text:
        new = [0]
        for i, p in enumerate(pattern, 1):
            new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (p != char)))
        row = new
        best = min(best, row[-1])
    return best


@pytest.mark.parametrize("seed", range(30))
def test_bit_parallel_distance(seed):
    rng = random.Random(seed)
    pattern = "".join(rng.choice("abc ") for _ in range(rng.randint(1, 150)))
    text = "".join(rng.choice("abc ") for _ in range(rng.randint(0, 50))) + pattern[5:60] + "b" + pattern[60:]
    bits = {c: sum(1 << i for i, p in enumerate(pattern) if p == c) for c in "abc "}
    assert edit_distance_within(bits, len(pattern), text)[0] == slow_distance(pattern, text)


def test_finder_misses_no_item_within_budget():
    rng = random.Random(2)
    words = [f"{rng.choice('bdfgk')}{rng.choice('aeiou')}{rng.randrange(30)}" for _ in range(200)]
    items = [" ".join(rng.choices(words, k=rng.randint(5, 40))) for _ in range(30)]
    finder = ItemFinder(items, 0.08)
    for _ in range(200):
        i = rng.randrange(30)
        inside = list(items[i])
        for _ in range(rng.randint(0, 12)):
            at = rng.randrange(len(inside))
            inside[at: at + 1] = rng.choice(["", "x", "xy"])
        text = " ".join(rng.choices(words, k=50)) + " " + "".join(inside) + " " + " ".join(rng.choices(words, k=50))
        found = {m.item: m.distance for m in finder.find(text)}
        distance = slow_distance(items[i], text)
        assert found.get(i) == (distance if distance <= int(len(items[i]) * 0.08) else None)


def test_stored_passages(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    exact = {(d.doc_id, i.item_id) for d in docs.collect() for i in items.collect() if plain(i.text.encode()) in plain(d.text.encode())}
    rows = find_items(docs, items).collect()
    assert exact and exact == {(r.doc_id, r.item_id) for r in rows if not r.distance}


def test_odd_passages(spark):
    # Made-up texts: changed case and punctuation, empty, null and very short ones.
    item = "The quick brown fox, jumps over the lazy dog near a river."
    docs = spark.createDataFrame([(1, "x " + re.sub(r"\W+", " -- ", item.upper()) + " y"), (2, None), (3, ""), (None, item), (5, "the lazy dog")], "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, item), (12, None), (13, "the lazy dog"), (14, "")], "item_id long, text string")
    rows = find_items(docs, items).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in rows) == [(0, 10), (0, 11), (1, 10), (1, 11)]
    assert find_items(docs.limit(0), items).count() == 0 and find_items(docs, items.limit(0)).count() == 0


def test_passages_without_spaces(spark):
    # Made-up question in Japanese, and one of four long words.
    item, words = "水の沸点は標高が高くなるとどのように変わりますか", "Photosynthesis requires chlorophyll molecules"
    docs = spark.createDataFrame([(1, "前の文です。" + item + "。次の文です。"), (2, "別の文だけがここにあります。"), (3, f"So {words}.")], "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, words), (12, "文です")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_items(docs, items).collect()) == [(1, 10), (3, 11)]


def test_items_with_the_same_id_column_as_documents(spark):
    passage = "a made up passage of seven plain words"
    table = spark.createDataFrame([(1, f"Before. {passage} after"), (2, "nothing to find here")], "doc_id long, text string")
    items = spark.createDataFrame([(9, passage)], "doc_id long, text string")
    assert [(r.doc_id, r.item_doc_id) for r in find_items(table, items, item_col="doc_id").collect()] == [(1, 9)]


def test_texts_are_taken_from_a_batch_slice_by_slice():
    """Made-up texts of 40 MB in one batch: only those of the current and the next slice are copied."""
    batch = pa.RecordBatch.from_arrays([pa.array(["x" * 100_000] * 399 + [None])], names=["t"])
    tracemalloc.start()
    sizes = [sum(map(len, texts)) for _, texts in text_slices(iter([batch]), "t")]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(sizes) == 39_900_000
    assert peak < 3 * SLICE_BYTES
