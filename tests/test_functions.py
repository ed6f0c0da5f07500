"""Column functions on small rows built here, including odd values (all made up for the test)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from registry_lake.functions import columns as C
from registry_lake.functions.json import bigint_at, content_hash, text_at, try_parse_document


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_surrogate_key_matches_md5_of_joined_text(spark):
    got = one(spark, C.surrogate_key("a", "b"), [(1, "x"), (None, "x")], "a bigint, b string")
    import hashlib
    assert got[0] == hashlib.md5(b"1-x").hexdigest()
    assert got[1] == hashlib.md5(b"_dbt_utils_surrogate_key_null_-x").hexdigest()
    assert one(spark, C.surrogate_key("a"), [(1,)], "a bigint") == ["c4ca4238a0b923820dcc509a6f75849b"]


def test_normalize_text_removes_only_the_first_mark(spark):
    got = one(spark, C.normalize_text("s"), [("  Main St., Apt. 4 ",), ("No marks",), (None,)], "s string")
    assert got == ["main st, apt. 4", "no marks", None]


def test_strip_first_non_digit(spark):
    got = one(spark, C.strip_first_non_digit("s"), [("(555) 123-4567",), ("12345-6789",), ("123",)], "s string")
    assert got == ["555) 123-4567", "123456789", "123"]


def test_zip_parts(spark):
    rows = [("12345-6789",), ("123456789",), ("1234",), ("12345",)]
    z5 = one(spark, C.zip5(C.strip_first_non_digit("z")), rows, "z string")
    z9 = one(spark, C.zip9(C.strip_first_non_digit("z")), rows, "z string")
    assert z5 == ["12345", "12345", None, "12345"]
    assert z9 == ["123456789", "123456789", None, None]


def test_state_region_is_exact(spark):
    got = one(spark, C.state_region("s"), [("VA",), ("va",), ("PR",), ("DC",), ("ME",), (None,)], "s string")
    assert got == ["South", None, None, "South", "Northeast", None]


def test_safe_percentage_rounds_half_up(spark):
    got = one(spark, C.safe_percentage("a", "b"), [(1, 8), (2, 3), (0, 0), (1, None)], "a bigint, b bigint")
    assert got == [Decimal("12.50"), Decimal("66.67"), Decimal("0.00"), Decimal("0.00")]


def test_rounded_ratio(spark):
    got = one(spark, C.rounded_ratio("a", "b"), [(1, 8), (5, 3)], "a bigint, b bigint")
    assert got == [Decimal("0.13"), Decimal("1.67")]


def test_sorted_list_and_set(spark):
    df = spark.createDataFrame([(["b", None, "a", "b"],), ([None],), ([],)], "v array<string>")
    assert [r[0] for r in df.select(C.sorted_list(F.col("v"))).collect()] == ["a, b", None, None]
    agg = spark.createDataFrame([("b",), (None,), ("a",), ("b",)], "v string")
    assert agg.agg(C.sorted_set_keep_null("v")).first()[0] == ["a", "b", None]
    assert agg.agg(C.sorted_list_agg("v")).first()[0] == "a, b"


def test_in_delimited_list(spark):
    rows = [("VA", "PR, VA"), ("V", "PR, VA"), (None, "VA"), ("VA", None), ("VA", "")]
    assert one(spark, C.in_delimited_list("s", "l"), rows, "s string, l string") == [True, False, False, False, False]


def test_elapsed_days_counts_whole_periods_toward_zero(spark):
    rows = [(dt.datetime(2020, 1, 1, 12), dt.datetime(2020, 1, 3, 0)),
            (dt.datetime(2020, 1, 3, 0), dt.datetime(2020, 1, 1, 12)),
            (dt.datetime(2025, 3, 7, 0), None), (None, None)]
    got = one(spark, C.elapsed_days("s", "e", "2025-03-09"), rows, "s timestamp_ntz, e timestamp_ntz")
    assert got == [1, -1, 2, None]


def test_number_versions_across_slices(spark):
    """A key spread over many slices is numbered as one sequence (brute force below)."""
    import random

    from registry_lake.operators.relational import number_versions

    rnd = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    rows = [("hot", base + dt.timedelta(seconds=i), f"n{i % 7}") for i in range(400)]
    rows += [(f"k{i}", base + dt.timedelta(seconds=rnd.randint(0, 50)), "x") for i in range(60)]
    rows += [(None, base, "a"), (None, base + dt.timedelta(seconds=1), "b")]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v string")
    got = {(r.k, r.ts, r.v): (r.version_sequence, r.valid_to, r.is_current)
           for r in number_versions(df, ["k"], [F.col("ts").asc(), F.col("v").asc_nulls_last()], "ts").collect()}
    want = {}
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    for k, rs in by.items():
        rs = sorted(rs, key=lambda r: (r[1], r[2]))
        for i, r in enumerate(rs):
            nxt = rs[i + 1][1] if i + 1 < len(rs) else dt.datetime(9999, 12, 31)
            want[r] = (i + 1, nxt, i + 1 == len(rs))
    assert got == want


def test_generic_operators(spark):
    from registry_lake.operators import relational as R
    from registry_lake.operators.checks import length_between

    df = spark.createDataFrame([(1, "a", "x", 3), (1, "b", "y", 1), (1, "a", "z", 2), (2, "b", None, 5)],
                               "k bigint, cat string, v string, pos bigint")
    wide = {r.k: r for r in R.pivot_max(df, ["k"], "cat", {"a": ["v"], "b": ["v"]}).collect()}
    assert (wide[1].a_v, wide[1].b_v, wide[2].a_v, wide[2].b_v) == ("z", "y", None, None)
    first = {r.k: r.pos for r in R.dedup_by_position(df, ["k"], "pos").collect()}
    last = {r.k: r.pos for r in R.dedup_by_position(df, ["k"], "pos", keep="last").collect()}
    assert first == {1: 1, 2: 5} and last == {1: 3, 2: 5}
    assert R.require(df, ["v"]).count() == 3
    arr = spark.createDataFrame([(1, [1, 2]), (2, None), (3, [])], "k bigint, a array<int>")
    assert sorted((r.k, r.element) for r in R.explode_array(arr, F.col("a")).collect()) == [(1, 1), (1, 2)]
    assert [r.v for r in length_between(df, "v", 2, 3).collect()] == ["x", "y", "z"]


def test_json_type_and_flatten(spark):
    from registry_lake.functions.json import flatten, json_type

    # made-up document for the test
    df = spark.createDataFrame([('{"o": {"a": 1}, "l": [1], "s": "x", "n": 2.5, "b": true, "z": null, '
                                 '"t": "2020-01-01T00:00:00.1234567", "p": "TRUE"}',)], "doc string")
    v = df.select(F.parse_json("doc").alias("v"))
    kinds = v.select(*[json_type(F.try_variant_get("v", f"$.{k}", "variant")).alias(k)
                       for k in ["o", "l", "s", "n", "b", "z", "missing"]]).first()
    assert tuple(kinds) == ("object", "array", "string", "number", "boolean", "null", None)
    flat = flatten(v, "v", {"s": ("$.s", "string"), "t": ("$.t", "timestamp"), "p": ("$.p", "boolean"),
                            "a": ("$.o.a", "bigint"), "gone": ("$.x.y", "string")}).first()
    assert (flat.s, flat.t, flat.p, flat.a, flat.gone) == ("x", dt.datetime(2020, 1, 1, 0, 0, 0, 123456), True, 1, None)


def test_spread_only_touches_small_scans(spark):
    import os
    import tempfile

    from registry_lake.sources.tables import spread

    root = tempfile.mkdtemp(prefix="spread-test-")
    many = os.path.join(root, "many")
    spark.range(0, 4000, numPartitions=40).write.parquet(many)
    one = os.path.join(root, "one")
    spark.range(0, 10, numPartitions=1).write.parquet(one)
    big = spark.read.parquet(many)
    assert spread(big) is big
    small = spread(spark.read.parquet(one))
    assert small.rdd.getNumPartitions() == min(spark.sparkContext.defaultParallelism, 64) > 1
    assert sorted(r.id for r in small.collect()) == list(range(10))


def test_hashes_tell_numbers_apart_by_value_and_type(spark):
    # Made-up documents; each group holds spellings of one value.
    long = "123456789012345678901234567890123456789012345"
    groups = [
        ['{"a": 1, "b": 2}', '{ "b":2,"a" :1}'], ['{"a": 1.0, "b": 2}', '{"b": 2, "a": 1.00}', '{"a": 10e-1, "b": 2}', '{"a": 0.1E+1, "b": 2}'],
        ['{"a": 1000.0}', '{"a": 1e3}'], ['{"a": 1000}'], ['{"a": "1e3"}'], ['{"a": -1e3}'], ['{"a": 0.0}', '{"a": 0e5}'], ['{"a": 0}'],
        [f'{{"a": {long}}}', f'{{"a":{long}}}'], [f'{{"a": {long[:-1]}6}}'], [f'{{"a": 0.{long}}}'], [f'{{"a": 0.{long[:-1]}6}}'],
        ['{"a": "costs, 1.5", "b": [1.5]}', '{"b": [1.50], "a": "costs\\u002c 1.5"}'], ['{"a": "costs, 1.50", "b": [1.5]}'],
    ]
    rows = [(i, text) for i, texts in enumerate(groups) for text in texts]
    df = spark.createDataFrame(rows, "i int, t string")
    got = {}
    for r in df.select("i", content_hash(try_parse_document("t")).alias("h")).collect():
        got.setdefault(r.i, set()).add(r.h)
    assert all(len(hashes) == 1 for hashes in got.values()) and len(set.union(*got.values())) == len(groups)


def test_fields_keep_numbers_as_written(spark):
    doc = '{"a": 1.0, "b": 1e3, "c": 12, "d": 12345678901234567890123, "e": {"f": 7.0}, "g": "x"}'
    v = try_parse_document(F.lit(doc))
    row = spark.range(1).select(*[text_at(v, f"$.{k}") for k in ("a", "b", "c", "d", "e.f", "g")], *[bigint_at(v, f"$.{k}") for k in ("a", "b", "c", "g", "z")]).first()
    assert list(row) == ["1.0", "1e3", "12", "12345678901234567890123", "7.0", "x", 1, 1000, 12, None, None]
