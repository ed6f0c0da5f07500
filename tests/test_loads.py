"""Loads: the one-pass replay and the audited file-by-file loads against a Python simulation."""

import datetime as dt
import json

import pytest

from registry_lake.plans import history as H
from registry_lake.session import new_run_dir
from registry_lake.sources.tables import read_feed, read_load_history, read_raw
from registry_lake.sources.warehouse import Warehouse
from simulate import canon, replay, table

TIME = dt.datetime(2025, 3, 10, 6)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d(request, data_root):
    return f"{data_root}/{request.param}"


def test_version_history(spark, d):
    _, _, versions = replay(table(d, "raw_entities"), table(d, "entity_feed"))
    got = {}
    for r in H.entity_version_history(read_raw(spark, d), read_feed(spark, d)).collect():
        got.setdefault(r.ce_id, []).append(r)
    assert set(got) == set(versions)
    for k, vs in versions.items():
        rows = sorted(got[k], key=lambda r: r.version_sequence)
        assert [r.version_sequence for r in rows] == list(range(1, len(vs) + 1))
        assert [r.valid_from for r in rows] == [t for t, _ in vs]
        assert [str(r.valid_to) for r in rows][-1].startswith("9999-12-31")
        assert [r.is_current for r in rows] == [False] * (len(vs) - 1) + [True]
        assert [r.id_340b for r in rows] == [json.loads(doc).get("id340B") for _, doc in vs]


def test_landing_folder_load(spark, d):
    from registry_lake.plans.landing_load import load_landing_files
    from registry_lake.sources.tables import read_landing_files
    from simulate import landing_feed

    wh = Warehouse(spark, new_run_dir(spark, "test-landing")).initialize(read_raw(spark, d), read_load_history(spark, d))
    results = load_landing_files(wh, read_landing_files(spark, d))
    state, summary, _ = replay(table(d, "raw_entities"), landing_feed(table(d, "landing_files")))
    assert [r.status == "COMPLETED" for r in results] == [s["loadable"] for s in summary]
    assert [r.source for r in results] == [s["file_name"] for s in summary]
    got = {r.ce_id: (r._loaded_at, r.id_340b, canon(json.loads(r.data))) for r in wh.current_raw().collect()}
    assert got == {k: (s["_loaded_at"], s["id_340b"], s["canon"]) for k, s in state.items()}
    errors = [r for r in wh.audit().collect() if r.status == "ERROR" and r.load_id > 107]
    assert len(errors) == sum(not s["loadable"] for s in summary)
    assert all(any(r.error_message.startswith(s["file_name"]) for r in errors) for s in summary if not s["loadable"])


def warehouse(spark, root, docs, **options):
    # Made-up stored entities: (ce_id, document, stored hash).
    rows = [(TIME, i, "old", doc, h) for i, doc, h in docs]
    raw = spark.createDataFrame(rows, "_loaded_at timestamp_ntz, ce_id bigint, id_340b string, data string, data_hash string")
    history = spark.createDataFrame([], "load_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, records_processed bigint, status string, error_message string")
    raw.write.parquet(f"{root}/stored")
    return Warehouse(spark, f"{root}/warehouse", **options).initialize(f"{root}/stored", history)


def test_new_landing_file_under_an_old_name_loads(spark, tmp_path):
    from registry_lake.plans.landing_load import load_landing_files

    wh = warehouse(spark, tmp_path, [])
    schema = "path string, modification_time timestamp_ntz, length bigint, content binary"
    for day in (0, 1, 1):
        content = bytearray(f'{{"coveredEntities": [{{"ceId": {day}}}]}}'.encode())
        load_landing_files(wh, spark.createDataFrame([("/in/export.json", TIME + dt.timedelta(day), len(content), content)], schema))
    assert sorted(r.ce_id for r in wh.current_raw().collect()) == [0, 1] and wh.applied().count() == 2


def test_landing_files_share_their_jobs(spark, tmp_path):
    """Made-up exports that change, repeat and take back one entity's document, between files that cannot load."""
    from registry_lake.plans.landing_load import load_landing_files

    wh = warehouse(spark, tmp_path, [(1, '{"ceId": 1, "n": 0}', "h"), (2, '{"ceId": 2}', None)], compact_after=4)
    texts = ['{"n": 0, "ceId": 1}', '{"ceId": 1, "n": 1}\n{"ceId": 2, "n": 1}', '{"n": 1, "ceId": 1}', '{"n": 5}', "", '{"ceId": 1, "n": 0}', '{"ceId": 3}\n{"ceId": 3, "n": 1}']
    rows = [(f"/in/{i}.jsonl", TIME + dt.timedelta(i), len(t), bytearray(t.encode())) for i, t in enumerate(texts)]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("landing", "landing")
    results = load_landing_files(wh, files)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs.getJobIdsForGroup("landing")) < 5 * len(texts)
    assert [(r.load_id, r.records_processed) for r in results] == [(1, 1), (2, 2), (3, 1), (4, 0), (5, 0), (6, 1), (7, 1)]
    assert [r.error_message for r in results if r.status == "ERROR"] == [
        "/in/3.jsonl: record at position 0 is missing_key", "/in/4.jsonl: record at position -1 is unparsable"]
    changes = {n: sorted(r.ce_id for r in spark.read.parquet(wh.raw_path(n)).filter("ce_id is not null").collect()) for n in (1, 2, 3, 6, 7)}
    assert changes == {1: [], 2: [1], 3: [], 6: [1], 7: [3]}
    for at in (wh, Warehouse(spark, wh.root)):
        assert {r.ce_id: (r._loaded_at, r.data) for r in at.current_raw().collect()} == {
            1: (TIME + dt.timedelta(5), texts[5]), 2: (TIME, '{"ceId": 2}'), 3: (TIME + dt.timedelta(6), '{"ceId": 3}')}
    assert load_landing_files(Warehouse(spark, wh.root), files) == []
