"""Documents are parsed, and written as canonical text, once for all uses of a query."""

import json

import pandas as pd
from pyspark.sql import functions as F

from compare import parses
from registry_lake.functions import documents
from registry_lake.functions.json import content_hash, try_parse_document
from registry_lake.plans import profile as P
from registry_lake.sources.tables import  table_path

DATA = "/root/testdata/sf0.001"


def test_canonical_text_is_computed_once(spark):
    df = spark.createDataFrame([('{"a": 1}',)], "t string").select(content_hash(try_parse_document("t")))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("StructsToJsonEvaluator") == 1


def test_profile_runs_no_job_of_its_own(spark):
    """Made-up text that would fail a job that parses it."""
    df = spark.createDataFrame([(json.dumps({"a": [1]}),)], "doc string").withColumn("doc", F.concat("doc", F.raise_error(F.lit("read too early")).cast("string")))
    P.json_path_groups(P.profile_documents(df))


def test_keys_are_checked_only_where_one_may_repeat(monkeypatch):
    """A check calls Python for every object, which takes longer than reading it."""
    make, checked = json.JSONDecoder, []

    def decoder(object_pairs_hook=None, **options):
        hook = object_pairs_hook and (lambda pairs: checked.append(pairs) or object_pairs_hook(pairs))
        return make(object_pairs_hook=hook, **options)

    monkeypatch.setattr(documents.json, "JSONDecoder", decoder)
    read = documents._reader(["a"])
    # Made-up documents; in the third repeated one an escaped colon makes up for the lost one.
    assert read(pd.Series([b'{"a": {"b": 1.50}, "c": [{"b": 2}]}', b'{"a": "x:y"}']))["hash"].notna().all() and not checked
    repeated = [b'{"a": 1, "a": 1}', b'{"a": [{"b": ":", "b": 2}]}', b'{"a": 1, "a": "\\u003a"}', b'{"a": 1, "a": "\\u003A"}']
    assert read(pd.Series(repeated))["hash"].isna().all()
    assert read(pd.Series([b'{"a": "\\u003a"}', b'{"a": ":"}']))["hash"].nunique() == 1
