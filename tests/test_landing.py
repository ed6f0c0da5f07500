"""Landing files: envelope scan, JSON Lines fallback, rejection and the head probe.

Every file here is made up for the test, including the broken ones.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from registry_lake.sources import landing as LD

T = dt.datetime(2025, 3, 1)
GOOD = {"coveredEntities": [{"ceId": 1, "name": "A"}, {"name": "no key"}, "text", {"ceId": 2}]}


def files(spark, items):
    rows = [(p, T + dt.timedelta(minutes=i), len(c), bytearray(c)) for i, (p, c) in enumerate(items)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


def sample(spark):
    good = json.dumps(GOOD).encode()
    return files(spark, [
        ("compact.json", good),
        ("indented_crlf.json", json.dumps(GOOD, indent=2).replace("\n", "\r\n").encode()),
        ("bom.json", "﻿".encode() + good),
        ("truncated.json", good[:40]),
        ("empty.json", b""),
        ("lines.jsonl", b'{"ceId": 5}\n\n{"ceId": 6}\n'),
        ("table.csv", b"ce_id,name\n1,A\n"),
        ("wrong_root.json", b'{"entities": [{"ceId": 9}]}'),
        ("two_docs.json", good + b"\n" + good),
    ])


def test_envelope_scan(spark):
    recs, rejected = LD.export_envelope_scan(sample(spark))
    got = sorted((r.path, r.pos, r.ce_id, json.loads(r.element)) for r in recs.collect())
    want = sorted((p, i, e.get("ceId") if isinstance(e, dict) else None, e)
                  for p in ("compact.json", "indented_crlf.json", "bom.json") for i, e in enumerate(GOOD["coveredEntities"]))
    assert got == want
    rej = {r.path for r in rejected.collect()}
    assert rej == {"truncated.json", "empty.json", "lines.jsonl", "table.csv", "wrong_root.json", "two_docs.json"}


def test_text_after_the_document_is_found(spark):
    good = json.dumps(GOOD)
    after = ["}", "]", "]}", "}]", ', "x": 1', ", {}", ",", ' "x"', "{}", "] }", "}, {"]
    recs, rejected = LD.export_envelope_scan(files(spark, [(f"{i}.json", (good + x).encode()) for i, x in enumerate([*after, " \r\n"])]))
    assert {r.path for r in recs.collect()} == {f"{len(after)}.json"}
    assert {r.path for r in rejected.collect()} == {f"{i}.json" for i in range(len(after))}


def test_rejection_reasons(spark):
    made = {"a": b" ", "b": b'{"coveredEntities": [1', "c": b"[1]", "d": b'{"coveredEntities": {}}', "e": b'{"coveredEntities": null}', "f": b"{'coveredEntities': []}"}
    got = {r.path: r.reason.split(" (")[0] for r in LD.export_envelope_scan(files(spark, made.items()))[1].collect()}
    none, broken = "no coveredEntities array", "not a single JSON document"
    assert got == {"a": "empty file", "b": broken, "c": "root is not a JSON object", "d": none, "e": none, "f": broken}


def test_export_over_128_mib_gives_all_records(spark):
    record = lambda i: F.concat(F.lit('{"ceId":'), i.cast("string"), F.lit(',"note":"'), F.repeat(F.lit("x"), 1_000_000), F.lit('"}'))
    records = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(140)), record), ",")
    content = F.concat(F.lit('{"coveredEntities":['), records, F.lit("]}")).cast("binary")
    export = spark.range(1).select(F.lit("large.json").alias("path"), F.lit(T).alias("modification_time"), content.alias("content"))
    got = LD.export_envelope_scan(export)[0].agg(F.count("pos"), F.sum("ce_id"), F.min(F.length("element"))).first()
    assert got[0] == 140 and got[1] == 140 * 141 // 2 and got[2] > 1_000_000


def test_landing_records_accept_json_lines(spark):
    recs = LD.landing_records(sample(spark)).collect()
    ok = {r.source for r in recs if r.file_ok}
    # two object lines are JSON Lines; their loads fail later for want of ceId
    assert ok == {"compact.json", "indented_crlf.json", "bom.json", "lines.jsonl", "wrong_root.json", "two_docs.json"}
    lines = sorted((r.pos, r.doc) for r in recs if r.source == "lines.jsonl")
    assert lines == [(0, '{"ceId": 5}'), (2, '{"ceId": 6}')]
    bad = {r.source for r in recs if not r.file_ok}
    assert bad == {"truncated.json", "empty.json", "table.csv"}


def test_probe(spark):
    content = "﻿{\n  [é]}".encode() + b"\xff" + b"{" * 2000
    df = files(spark, [("a.json", content), ("b.json", b"  \r\n{}")])
    got = {r.path: r for r in LD.probe_files(df).collect()}
    a, b = got["a.json"], got["b.json"]
    head = content[:1000].decode("utf-8", "replace")
    assert a.starts_with_brace is False and b.starts_with_brace is True
    assert a.has_newline is True and b.has_newline is True
    assert (a.open_braces, a.close_braces, a.open_brackets, a.close_brackets) == (
        head.count("{"), head.count("}"), head.count("["), head.count("]"))
    assert abs(a.size_mib - len(content) / 1048576) < 1e-12
