"""Path profile against a brute-force Python walk of the same documents."""

import json

from pyspark.sql import functions as F

from registry_lake.plans import profile as P
from registry_lake.sources.tables import read_feed
from simulate import distinct_records, parse, table


def walk(obj, path, out):
    if isinstance(obj, dict):
        for k, v in obj.items():
            walk(v, f"{path}.{k}" if path else k, out)
    elif isinstance(obj, list):
        for v in obj:
            walk(v, path, out)
    else:
        out.append((path, obj))


def type_name(v):
    return type(v).__name__


def text(v):
    return str(v)


def brute(docs):
    stats = {}
    for d in docs:
        leaves = []
        walk(d, "", leaves)
        for path, v in leaves:
            s = stats.setdefault(path, [set(), 0, set()])
            s[0].add(type_name(v))
            s[1] += 1
            if v is not None:
                s[2].add(text(v))
    return {p: (sorted(t), n, sorted(x)[:3]) for p, (t, n, x) in stats.items()}


def profile_of(spark, docs):
    df = spark.createDataFrame([(json.dumps(d),) for d in docs], "doc string")
    return {r.path: (r.types, r.occurrences, r.samples) for r in P.profile_documents(df).collect()}


def test_profile_small_documents(spark):
    # made-up documents with nesting, mixed arrays, nulls and empty containers
    docs = [
        {"a": 1, "b": {"c": [1, 2.5, {"d": True}], "e": {}}, "f": [], "g": None, "h": [[{"i": "x"}]]},
        {"a": "1", "b": {"c": "s"}, "h": [[{"i": "y"}, {"i": "a"}]], "j": 10 ** 20},
    ]
    assert profile_of(spark, docs) == brute(docs)


def test_numbers_keep_their_type_and_text(spark):
    # Made-up numbers in every spelling, also inside strings and names.
    big = "123456789012345678901234567890123456789012345"
    texts = [f'{{"a": 1.0, "b": [1e3, -2.50E-1, {big}], "c": "x, 1.0", "d 1.5": 12, "e": {{"f": "\\" 7.0"}}}}', '{"a": 100000000000000000001, "b": [-3]}']
    got = {r.path: (r.types, r.occurrences, r.samples) for r in P.profile_documents(spark.createDataFrame([(t,) for t in texts], "doc string")).collect()}
    assert got == {
        "a": (["float", "int"], 2, ["1.0", "100000000000000000001"]), "b": (["float", "int"], 4, ["-2.50E-1", "-3", big]),
        "c": (["str"], 1, ["x, 1.0"]), "d 1.5": (["int"], 1, ["12"]), "e.f": (["str"], 1, ['" 7.0']),
    }


def test_only_summaries_are_shuffled(spark):
    # 20,000 different values at one path leave at most three a task.
    rows = spark.range(0, 20_000, 1, 4).select(F.lit("a").alias("path"), F.lit("str").alias("type"), F.sha2(F.col("id").cast("string"), 256).alias("sample"))
    summaries = P.path_summaries(rows, 3).collect()
    assert len(summaries) == 4 * (1 + 3) and sum(r.n for r in summaries) == 20_000


def test_profile_feed(spark, data_root):
    d = f"{data_root}/sf0.01"
    recs = distinct_records(table(d, "entity_feed"))
    docs = [parse(r["doc"])[0] for rows in recs.values() for r in rows.values()]
    docs = [x for x in docs if x is not None]
    got = {r.path: (r.types, r.occurrences, r.samples) for r in P.json_path_profile(read_feed(spark, d)).collect()}
    assert got == brute(docs)


def test_capped_profile_and_groups(spark, data_root):
    d = f"{data_root}/sf0.01"
    feed = table(d, "entity_feed")
    name = "ce_daily_export_20250305.json"
    rows = distinct_records(feed)[name]
    objs = [parse(rows[p]["doc"])[0] for p in sorted(rows) if parse(rows[p]["doc"])[0] is not None][:100]
    got = {r.path: (r.types, r.occurrences, r.samples)
           for r in P.json_path_profile_capped(read_feed(spark, d), name, 100).collect()}
    assert got == brute(objs)
    groups = P.json_path_groups(P.json_path_profile(read_feed(spark, d))).collect()
    assert [(g.group_name, g.path) for g in groups] == sorted((g.group_name, g.path) for g in groups)
    assert all(g.path.count(".") <= 2 and len(g.sample_text) <= 100 for g in groups)
    assert {g.group_name for g in groups if "." not in g.path} == {"Core Fields"}
