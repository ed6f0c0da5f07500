"""Staging models on documents made up for the test, with missing, null and oddly shaped fields."""

import json

import pytest

from registry_lake.plans import intermediate as I
from registry_lake.plans import staging as S

T0 = "2025-02-01 00:00:00"


def docs(spark, *objs):
    rows = [(T0, o.get("ceId"), o.get("id340B"), json.dumps(o), "h") for o in objs]
    raw = spark.createDataFrame(rows, "_loaded_at string, ce_id bigint, id_340b string, data string, data_hash string")
    return S.parse_raw(raw.withColumn("_loaded_at", raw["_loaded_at"].cast("timestamp_ntz")))


def test_addresses_always_have_billing_and_street(spark):
    p = docs(spark,
             {"ceId": 1, "id340B": "A1", "shippingAddresses": {"city": "X"}},
             {"ceId": 2, "id340B": "A2", "billingAddress": None, "shippingAddresses": [5, {"addressLine1": "L",
              "is340BStreetAddress": True}, {"addressLine1": "L"}]},
             {"ceId": 3, "id340B": "A3", "shippingAddresses": "scalar"})
    rows = S.stg_addresses(p).collect()
    by = {}
    for r in rows:
        by.setdefault(r.ce_id, []).append(r)
    assert sorted(r.address_type for r in by[1]) == ["billing", "street"]
    assert sorted(r.address_type for r in by[3]) == ["billing", "street"]
    ship = [r for r in by[2] if r.address_type == "shipping"]
    assert len(ship) == 3
    assert sorted((r.address_line1 or "", str(r.is_340b_street_address)) for r in ship) == [
        ("", "None"), ("L", "None"), ("L", "True")]
    assert all(r.is_340b_street_address is False for r in rows if r.address_type != "shipping")
    # two shipping rows with the same first line share an id
    ids = [r.address_id for r in ship if r.address_line1 == "L"]
    assert ids[0] == ids[1]


def test_ids_from_array_and_root_keep_duplicates(spark):
    p = docs(spark, {"ceId": 1, "id340B": "A1", "state": "VA", "medicaidNumber": "M1",
                     "medicaidNumbers": [{"medicaidNumber": "M1", "state": "VA"},
                                         {"medicaidNumber": None, "state": "PR"}, "x"],
                     "npiNumbers": {"npiNumber": "N"}})
    med = S.stg_medicaid(p).collect()
    assert sorted((r.medicaid_number, r.state) for r in med) == [("M1", "VA"), ("M1", "VA")]
    assert S.stg_npi(p).count() == 0


def test_pharmacies_need_an_id_and_an_array(spark):
    p = docs(spark,
             {"ceId": 1, "id340B": "A1", "contractPharmacies": [
                 {"pharmacyId": 7000001, "contractId": 9, "beginDate": "2020-01-01T00:00:00.1234567",
                  "address": {"state": "VA"}},
                 {"contractId": 10}, {"pharmacyId": None}, 3]},
             {"ceId": 2, "id340B": "A2", "contractPharmacies": {"pharmacyId": 1}})
    rows = S.stg_pharmacies(p).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.ce_id, r.pharmacy_id, r.contract_id, r.state) == (1, "7000001", "9", "VA")
    assert r.begin_date.microsecond == 123456


def test_contacts_without_name_are_dropped(spark):
    p = docs(spark, {"ceId": 1, "id340B": "A1", "authorizingOfficial": {"title": "CEO"},
                     "primaryContact": {"name": "P", "phoneNumberExtension": "12"}},
             {"ceId": 2, "id340B": "A2", "authorizingOfficial": None})
    rows = S.stg_contacts(p).collect()
    assert [(r.ce_id, r.contact_type, r.phone_extension) for r in rows] == [(1, "primary_contact", "12")]


def test_participation_text_is_case_insensitive_and_bad_text_fails(spark):
    p = docs(spark, {"ceId": 1, "participating": "true"}, {"ceId": 2, "participating": "FALSE"}, {"ceId": 3})
    assert [r.is_participating for r in S.stg_entities(p).orderBy("ce_id").collect()] == [True, False, None]
    bad = docs(spark, {"ceId": 4, "participatingStartDate": "not a date"})
    with pytest.raises(Exception):
        S.stg_entities(bad).collect()


def test_rollups_are_null_without_children(spark):
    p = docs(spark, {"ceId": 1, "id340B": "A1", "participating": "TRUE"},
             {"ceId": 2, "id340B": None, "participating": "TRUE", "npiNumbers": [{"npiNumber": "N1"}]})
    med = {r.ce_id: r for r in I.entities_with_medicaid(p).collect()}
    assert med[1].total_medicaid_numbers is None and med[1].medicaid_states is None
    ph = {r.ce_id: r for r in I.entities_with_pharmacies(p).collect()}
    assert ph[1].total_pharmacies is None and ph[1].snapshot_date is None
    npi = I.entities_with_npi(p).collect()
    assert sorted((r.ce_id, r.npi_number) for r in npi) == [(1, None), (2, None)]
