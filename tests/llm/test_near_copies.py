"""Similarity links and components against brute force."""

import random
import re

import numpy as np
import pytest

from registry_lake.llm.components import components
from registry_lake.llm.ngram_join import link_documents
from registry_lake.llm.prefix_tree import similar_groups


def brute_force(sets, percent):
    parent = {k: k for k in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            same = len(sets[a] & sets[b])
            if same and 100 * same >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {k: find(k) for k in sets}


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i: i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_prefix_tree_finds_every_link(percent):
    rng = random.Random(percent)
    sets = []
    for _ in range(60):
        base = set(rng.sample(range(2000), rng.randint(0, 60)))
        for _ in range(rng.randint(1, 6)):
            own = {x for x in base if rng.random() > 0.05} | {rng.randrange(2000) for _ in range(rng.randint(0, 4))}
            sets.append(own)
    rng.shuffle(sets)
    found = similar_groups([np.array(sorted(s), dtype=np.uint64) for s in sets], percent)
    assert dict(enumerate(found)) == brute_force(dict(enumerate(sets)), percent)


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(201, 200), (200, 202), (202, 201), (300, 300)]
    rows = components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    want = {i: 0 for i in range(41)} | {100 + i: 100 for i in range(50)} | {200: 200, 201: 200, 202: 200}
    assert {r.node: r.component for r in rows} == want and len(rows) == len(want)


def made_up_documents():
    """Made-up near copies: texts with a few words changed, whole copies, short, empty and null texts."""
    rng = random.Random(5)
    rows = [None, "", " \n", "One", "one", "one two", "ONE two", "a b c", "A  b\tc"]
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randint(8, 120))]
        for _ in range(12):
            own = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                own[rng.randrange(len(own))] = f"x{rng.randrange(50)}"
            rows.append(" ".join(own))
    return dict(enumerate(rows))


@pytest.mark.parametrize("n,percent,slice_ngrams", [(3, 90, 2_000_000), (5, 80, 2_000_000), (3, 80, 300)])
def test_links_match_brute_force(spark, n, percent, slice_ngrams):
    docs = made_up_documents()
    df = spark.createDataFrame([(k, t, 0) for k, t in docs.items()], "doc_id long, text string, component_id int")
    rows = link_documents(df, n=n, percent=percent, slice_ngrams=slice_ngrams).collect()
    sets = {k: shingles(t, n) for k, t in docs.items()}
    assert {r.doc_id: r.component_id for r in rows} == brute_force(sets, percent)
    assert {r.doc_id: r.n_shingles for r in rows} == {k: len(s) for k, s in sets.items()}


def test_links_of_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = link_documents(docs, n=3, percent=90).collect()
    assert {r.doc_id: r.component_id for r in rows} == brute_force({r.doc_id: shingles(r.text, 3) for r in docs.collect()}, 90)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert link_documents(spark.createDataFrame([], schema)).count() == 0
    same = " ".join(f"w{i}" for i in range(60))
    rows = link_documents(spark.createDataFrame([(None, same), (4, same + " end"), (None, None)], schema)).collect()
    assert sorted((r.doc_id is None, r.component_id) for r in rows if r.n_shingles) == [(False, 4), (True, 4)]
