"""Histories over all loads against a plain replay of the same files."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from registry_lake.plans import history as H
from registry_lake.sources.tables import read_feed, read_raw
from simulate import canon, file_order, replay, table

MADE_UP = [
    # Made-up versions of three entities; each inner list is one export.
    [{"ceId": 1, "a": 1, "n": None, "l": [1, 2], "entityType": "X", "participating": "TRUE"}, {"ceId": 2, "entityType": "X", "participating": "TRUE"}],
    [{"ceId": 1, "a": 1.0, "l": [2, 1], "entityType": "Y", "participating": "TRUE"}, {"ceId": 2, "entityType": "X"}],
    [{"ceId": 1, "a": "1", "l": [2, 1], "entityType": "Y", "participating": "FALSE", "N": {"x": 1}}, {"ceId": 3, "participating": "TRUE"}],
    [{"ceId": 1, "a": "1", "l": [2, 1], "entityType": "Y", "participating": "FALSE", "N": {"x": 2}}],
]


def contract(pharmacy, number, begin=None, certified=None):
    return {"pharmacyId": pharmacy, "contractId": number, "beginDate": begin, "certifiedDecertifiedDate": certified}


def exports(spark, files):
    rows = [(f"f{n}", dt.date(2025, 3, 1), dt.datetime(2025, 3, 1 + n), i, json.dumps(doc)) for n, docs in enumerate(files) for i, doc in enumerate(docs)]
    return spark.createDataFrame(rows, "file_name string, export_date date, arrived_at timestamp_ntz, pos bigint, doc string")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "_loaded_at timestamp_ntz, ce_id bigint, id_340b string, data string, data_hash string")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def versions(d):
    """Per entity its documents as (time, loading file or None, document)."""
    raw, feed = table(d, "raw_entities"), table(d, "entity_feed")
    stored = {r["ce_id"] for r in raw}
    names = {at: name for name, at in file_order(feed)}
    _, summary, found = replay(raw, feed)
    out = {k: [(t, None if i == 0 and k in stored else names[t], json.loads(doc)) for i, (t, doc) in enumerate(vs)] for k, vs in found.items()}
    return out, [(s["file_name"], s["arrived_at"]) for s in summary if s["loadable"]]


def test_changed_fields(spark, d, versions):
    want = {}
    for key, vs in versions[0].items():
        for (_, _, old), (t, name, new) in zip(vs, vs[1:]):
            want[name, key] = (t, sorted(k for k in old.keys() | new.keys() if k not in old or k not in new or canon(old[k]) != canon(new[k])))
    got = {(r.file_name, r.ce_id): (r.loaded_at, r.changed_fields) for r in H.entity_change_fields(read_raw(spark, d), read_feed(spark, d)).collect()}
    assert got == want and all(fields for _, fields in got.values())


def test_changed_fields_of_small_documents(spark, nothing):
    got = {(r.file_name, r.ce_id): r.changed_fields for r in H.entity_change_fields(nothing, exports(spark, MADE_UP)).collect()}
    assert got == {("f1", 1): ["a", "entityType", "l", "n"], ("f1", 2): ["participating"], ("f2", 1): ["N", "a", "participating"], ("f3", 1): ["N"]}


def trend(versions, files):
    state = {k: vs[0][2] for k, vs in versions.items() if vs[0][1] is None}
    changes = {}
    for k, vs in versions.items():
        for _, name, doc in vs:
            changes.setdefault(name, {})[k] = doc
    active = lambda s: {(k, doc.get("entityType")) for k, doc in s.items() if str(doc.get("participating")).upper() == "TRUE"}
    rows = {}
    for name, at in files:
        after = state | changes.get(name, {})
        before_all, after_all = (Counter(doc.get("entityType") for doc in s.values()) for s in (state, after))
        was, now = active(state), active(after)
        for kind in before_all.keys() | after_all.keys():
            of = lambda pairs: sum(t == kind for _, t in pairs)
            rows[name, kind] = (at, after_all[kind], of(now), of(now - was), of(was - now))
        state = after
    return rows


def test_participation_trend(spark, d, versions):
    got = H.participation_trend(read_raw(spark, d), read_feed(spark, d)).collect()
    assert {(r.file_name, r.entity_type): tuple(r)[2:] for r in got} == trend(*versions) and len(got) == len(trend(*versions))
    last = {}
    for r in sorted(got, key=lambda r: r.loaded_at):
        if r.entity_type in last:
            assert r.participating_entities == last[r.entity_type] + r.joined_entities - r.left_entities
        last[r.entity_type] = r.participating_entities


def test_trend_of_small_documents(spark, nothing):
    got = {(r.file_name, r.entity_type): tuple(r)[3:] for r in H.participation_trend(nothing, exports(spark, MADE_UP)).collect()}
    assert got == {
        ("f0", "X"): (2, 2, 2, 0), ("f1", "X"): (1, 0, 0, 2), ("f1", "Y"): (1, 1, 1, 0), ("f2", "X"): (1, 0, 0, 0), ("f2", "Y"): (1, 0, 0, 1),
        ("f2", None): (1, 1, 1, 0), ("f3", "X"): (1, 0, 0, 0), ("f3", "Y"): (1, 0, 0, 0), ("f3", None): (1, 1, 0, 0),
    }


def test_contract_history(spark, d, versions):
    def contracts(doc):
        found, listed = {}, doc.get("contractPharmacies")
        for p in listed if isinstance(listed, list) else []:
            if p.get("pharmacyId") is not None:
                text = lambda k: None if p.get(k) is None else str(p[k])
                dates = found.setdefault((text("pharmacyId"), text("contractId")), [None, None])
                for i, k in enumerate(["beginDate", "certifiedDecertifiedDate"]):
                    if p.get(k) is not None:
                        at = dt.datetime.fromisoformat(p[k][:26])
                        dates[i] = at if dates[i] is None else max(at, dates[i])
        return found

    want = {}
    for key, vs in versions[0].items():
        old = {}
        for n, (t, _, doc) in enumerate(vs, 1):
            new = contracts(doc)
            for c in old.keys() | new.keys():
                event = "appeared" if c not in old else "disappeared" if c not in new else "dates_changed" if old[c] != new[c] else None
                if event:
                    want[key, *c, n] = (t, event, *new.get(c, old.get(c)))
            old = new
    rows = H.pharmacy_contract_history(read_raw(spark, d), read_feed(spark, d)).collect()
    got = {tuple(r)[:4]: tuple(r)[4:] for r in rows}
    assert got == want and len(rows) == len(want) and {r.event for r in rows} >= {"appeared", "disappeared"}


def test_contract_that_comes_and_goes(spark, nothing):
    a, b = "2020-01-01T00:00:00", "2021-01-01T00:00:00"
    files = [[{"ceId": 1, "contractPharmacies": c}] for c in (
        [contract(7, 1, a), contract(7, 1, b), contract(8, None)], [contract(7, 1, b, a)], {"pharmacyId": 7}, [contract(7, 1), contract(None, 5)],
    )]
    got = H.pharmacy_contract_history(nothing, exports(spark, files)).orderBy("pharmacy_id", "version_sequence")
    assert [(r.pharmacy_id, r.version_sequence, r.event, r.begin_date and r.begin_date.year) for r in got.collect()] == [
        ("7", 1, "appeared", 2021), ("7", 2, "dates_changed", 2021), ("7", 3, "disappeared", 2021), ("7", 4, "appeared", None),
        ("8", 1, "appeared", None), ("8", 2, "disappeared", None),
    ]
