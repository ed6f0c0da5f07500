"""The batch reader of documents against the functions on variants."""

import json

from pyspark.sql import functions as F

from registry_lake.functions.documents import FIELD_HASHES, read_document
from registry_lake.functions.json import canonical_json, content_hash, is_json_object, try_parse_document

# Made-up documents, some of them broken on purpose.
TEXTS = [
    '{"b": [1, 2.50, 1e3, {"z": null, "a": true}], "a": "x\\u00e9\\n/\\"\\t", "é": "ü😀"}', '{"a": 100000000000000000001, "b": -0.0, "c": -12.340E+5}',
    ' \r\n{"a" : {}} \t', '{"a": 1}{"a": 2}', '{"a": 1} x', '{"a": 1, "a": 2}', '{"a": NaN}', '{"a": 01}', "[1]", "3", "null", "", "{", '{"a": "\t"}', None,
    '{"a": "\\ud800", "1.0": "1.0"}', '{"a": 123456789012345678, "b": -1234567890123456789}', "{'a': 1}", "{}",
]


def test_hashes_equal_those_of_variants(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "i int, t string")
    parsed = try_parse_document("t")
    want = {r.i: r.h for r in df.select("i", F.when(is_json_object("t", parsed), content_hash(parsed)).alias("h")).collect()}
    got = {r.i: r.h for r in df.select("i", read_document("t")["hash"].alias("h")).collect()}
    assert got == want and sum(h is not None for h in got.values()) == 6


def test_only_the_fields_asked_for_come_back(spark):
    df = spark.createDataFrame([('{"a": 1.50, "b": {"c": [1]}, "d": null}',)], "t string")
    read = lambda *keys: json.loads(df.select(read_document("t", keys)["fields"]).first()[0])
    assert read("a", "d", "x") == {"a": "\u00011.50", "d": None}
    assert set(read(FIELD_HASHES)[FIELD_HASHES]) == {"a", "b", "d"}
    assert df.select(F.md5(canonical_json(F.try_variant_get(try_parse_document("t"), "$.b", "variant")))).first()[0] == read(FIELD_HASHES)[FIELD_HASHES]["b"]
