"""Every model against its reference SQL, over the stored tables and the odd copy."""

import duckdb
import pytest

from compare import diff, duck_rows, register_tables, spark_rows
from registry_lake.plans import intermediate as I
from registry_lake.plans import marts as M
from registry_lake.plans import reports as R
from registry_lake.plans import staging as S
from registry_lake.plans.sql import reference_sql
from registry_lake.sources.tables import read_raw

MODELS = {
    "stg_entities": S.stg_entities, "stg_addresses": S.stg_addresses, "stg_contacts": S.stg_contacts,
    "stg_medicaid": S.stg_medicaid, "stg_npi": S.stg_npi, "stg_pharmacies": S.stg_pharmacies,
    "entities_with_addresses": I.entities_with_addresses, "entities_with_contacts": I.entities_with_contacts,
    "entities_with_medicaid": I.entities_with_medicaid, "entities_with_npi": I.entities_with_npi,
    "entities_with_pharmacies": I.entities_with_pharmacies, "dim_entities": M.dim_entities,
    "dim_contacts": M.dim_contacts, "dim_location": M.dim_location,
    "fact_pharmacy_relationships": M.fact_pharmacy_relationships,
    "fact_provider_participation": M.fact_provider_participation,
    "participation_overview": R.participation_overview, "organization_analysis": R.organization_analysis,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def setup(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    register_tables(con, d)
    return S.parse_raw(read_raw(spark, d)), con


@pytest.mark.parametrize("name", list(MODELS))
def test_model_matches_reference(setup, name):
    parsed, con = setup
    got = spark_rows(MODELS[name](parsed))
    want = duck_rows(con, reference_sql(name))
    assert not diff(got, want), diff(got, want)


def test_reports_are_sorted(setup):
    parsed, _ = setup
    rows = R.participation_overview(parsed).collect()
    keys = [(r.mission_alignment_category, r.days_in_program) for r in rows]
    for (c1, d1), (c2, d2) in zip(keys, keys[1:]):
        assert c1 <= c2
        if c1 == c2 and d1 is not None:
            assert d2 is not None and d1 >= d2
    cats = {r.mission_alignment_category for r in rows}
    assert cats == {"High Potential", "Moderate Potential", "Limited Potential"}
    org = R.organization_analysis(parsed).collect()
    ks = [(r.medicaid_state_count, r.pharmacy_state_count, r.location_count) for r in org]
    assert ks == sorted(ks, reverse=True)


CHECKS = [
    "check_id_340b_format", "check_entity_type_values", "check_start_date_floor",
    "check_termination_if_not_participating", "check_state_code_length", "check_billing_zip_format",
    "check_contact_unique_combination", "check_pharmacy_contract_unique", "check_location_state_code",
    "check_medicaid_entity_refs", "check_pharmacy_date_key_present", "check_npi_fanout_unique",
    "check_provider_fact_unique", "load_history_latest", "check_raw_source_keys", "check_contact_phone_format",
    "check_contact_role_count", "check_contact_current_version", "check_location_region_values",
    "check_fact_entity_refs", "check_organization_grain", "check_dimension_key_unique", "check_dim_entities_not_null",
    "check_declared_unique_keys", "compliance_monitor", "state_coverage_gaps",
]


@pytest.mark.parametrize("name", CHECKS)
def test_check_matches_reference(spark, data_root, name):
    from registry_lake import jobs

    d = f"{data_root}/odd"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    register_tables(con, d)
    got = spark_rows(getattr(jobs, name)(spark, d))
    want = duck_rows(con, reference_sql(name))
    assert not diff(got, want), diff(got, want)


@pytest.mark.parametrize("job, rows", [("check_staging_required_values", 81), ("check_mart_required_values", 95)])
def test_missing_values_match_reference(spark, data_root, job, rows):
    from registry_lake import jobs
    from registry_lake.plans.quality import required_columns

    d = f"{data_root}/odd"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    register_tables(con, d)
    got = {(r.table_name, r.column_name): r.failing_rows for r in getattr(jobs, job)(spark, d).collect()}
    assert len(got) == rows and any(got.values())
    for table in {t for t, _ in got}:
        checks = required_columns(table)
        counts = ", ".join(f"count(*) FILTER (WHERE {c.column} IS NULL AND ({c.where or 'true'}))" for c in checks)
        con.execute(f"CREATE TABLE m_{table} AS {reference_sql(table)}")
        want = con.execute(f"SELECT {counts} FROM m_{table}").fetchone()
        assert {c.column: n for c, n in zip(checks, want)} == {c: n for (t, c), n in got.items() if t == table}
