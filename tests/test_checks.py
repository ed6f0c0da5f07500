"""Checks find exactly the faults planted in small tables built here (ids, ZIPs and phones made up for the test)."""

import datetime as dt

from registry_lake.operators.checks import Check, run_checks
from registry_lake.plans import quality as Q
from registry_lake.plans.reach import approx_pharmacy_reach_by_state


def test_format_checks(spark):
    rows = [(1, "BL1", "12345", "VA", "VA"), (2, "bl1", "12345-678", "V", "VA"), (3, "BL1\n", "123456789", None, "VAX"),
            (4, None, None, "VA", None), (5, "A-1", "12345-6789", "  ", "VA")]
    dim = spark.createDataFrame(rows, "ce_id bigint, id_340b string, billing_zip string, primary_state string, billing_state string")
    assert sorted(r.ce_id for r in Q.check_id_340b_format(dim).collect()) == [2, 3, 5]
    assert sorted(r.ce_id for r in Q.check_billing_zip_format(dim).collect()) == [2, 3]
    got = sorted((r.ce_id, r.column_name) for r in Q.check_state_code_length(dim).collect())
    assert got == [(2, "primary_state"), (3, "billing_state")]


def test_phone_check_allows_whitespace_but_not_empty(spark):
    rows = [("k", 1, "(555) 123-4567"), ("k", 2, "555.123\t4567"), ("k", 3, ""), ("k", 4, "555x"), ("k", 5, None)]
    dc = spark.createDataFrame(rows, "contact_key string, version_sequence bigint, phone_number string")
    assert sorted(r.version_sequence for r in Q.check_contact_phone_format(dc).collect()) == [3, 4]


def test_start_date_and_termination(spark):
    t = dt.datetime
    rows = [(1, True, None, None), (2, True, t(1991, 12, 31), None), (3, True, t(1992, 1, 1), None),
            (4, False, None, None), (5, None, None, None), (6, False, t(2000, 1, 1), t(2020, 1, 1))]
    dim = spark.createDataFrame(rows, "ce_id bigint, is_participating boolean, participating_start_date timestamp_ntz, termination_date timestamp_ntz")
    dim = dim.withColumn("id_340b", dim.ce_id.cast("string"))
    assert sorted((r.ce_id, r.reason) for r in Q.check_start_date_floor(dim).collect()) == [(1, "missing"), (2, "before_1992")]
    assert [r.ce_id for r in Q.check_termination_if_not_participating(dim).collect()] == [4]


def test_suite_counts_planted_faults(spark):
    a = spark.createDataFrame([(1, "x"), (1, None), (2, "BAD"), (None, "x")], "k bigint, v string")
    parent = spark.createDataFrame([(1,)], "k bigint")
    checks = {"a": [Check("not_null", "k"), Check("unique", "k"), Check("accepted_values", "v", {"values": ["x"]}),
                    Check("references", "k", {"parent": "parent"}), Check("row_count", None, {"lo": 5}),
                    Check("not_null", "v", where="k = 1"), Check("column_type", "k", {"type": "bigint"}),
                    Check("equal_rowcount", None, {"other": "parent"})]}
    res = {r.check_name: r.failing_rows for r in run_checks({"a": a, "parent": parent}, checks).collect()}
    assert res == {"not_null_k": 1, "unique_k": 2, "accepted_values_v": 1, "references_k": 1, "row_count": 4,
                   "not_null_v": 1, "column_type_k": 0, "equal_rowcount": 3}


def test_repeated_groups_treat_nulls_as_equal(spark):
    rows = [(1, None, "a"), (1, None, "a"), (2, "p", None), (2, "p", "c")]
    df = spark.createDataFrame(rows, "ce_id bigint, pharmacy_id string, contract_id string")
    got = [(r.ce_id, r.occurrences) for r in Q.check_pharmacy_contract_unique(df).collect()]
    assert got == [(1, 2)]


def test_approximate_reach_within_five_percent(spark):
    rows = [("VA" if i % 3 else "va", str(i % 4000), i % 2500) for i in range(30000)] + [(None, "x", 1)]
    df = spark.createDataFrame(rows, "state string, pharmacy_id string, ce_id bigint")
    got = {r.state: r for r in approx_pharmacy_reach_by_state(df).collect()}
    for st in ("VA", "va"):
        sub = [r for r in rows if r[0] == st]
        assert got[st].contracts == len(sub)
        for est, exact in ((got[st].approx_pharmacies, len({r[1] for r in sub})),
                           (got[st].approx_entities, len({r[2] for r in sub}))):
            assert abs(est - exact) <= 0.05 * exact
    assert None not in got
