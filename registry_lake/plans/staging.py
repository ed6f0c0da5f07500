"""Staging models: flat, typed projections of the stored entity documents.

Each model takes the parsed raw table (:func:`parse_raw`), in which every stored
document has been parsed once into a variant column ``doc``. Models are pure
``DataFrame -> DataFrame`` functions; none reads a clock or writes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.columns import surrogate_key, ts_lit
from registry_lake.operators.relational import computed_once
from registry_lake.functions.json import (
    array_at,
    bool_at,
    elements_at,
    flatten,
    parse_document,
    text_at,
    timestamp_at,
    value_at,
)

RUN_TS = "2025-03-09 06:00:00"
AS_OF = "2025-03-09"

ADDRESS_FIELDS = {
    "address_line1": "$.addressLine1",
    "address_line2": "$.addressLine2",
    "city": "$.city",
    "state": "$.state",
    "zip": "$.zip",
}


def parse_raw(raw: DataFrame) -> DataFrame:
    """Parse each stored document once; a malformed stored document fails the job."""
    return computed_once(raw.select("_loaded_at", "ce_id", "id_340b", parse_document("data").alias("doc")))


# Root attributes of an entity document: output name -> (JSON path, type), in model order.
ENTITY_FIELDS = {
    "entity_name": ("$.name", "string"),
    "entity_type": ("$.entityType", "string"),
    "sub_name": ("$.subName", "string"),
    "is_participating": ("$.participating", "boolean"),
    "participating_start_date": ("$.participatingStartDate", "timestamp"),
    "grant_number": ("$.grantNumber", "string"),
    "medicaid_number": ("$.medicaidNumber", "string"),
    "certified_date": ("$.certifiedDecertifiedDate", "timestamp"),
    "termination_date": ("$.terminationDate", "timestamp"),
    "termination_reason": ("$.terminationReason", "string"),
    "primary_state": ("$.state", "string"),
}

_READERS = {"string": text_at, "boolean": bool_at, "timestamp": timestamp_at}


def entity_columns(doc: Column) -> dict[str, Column]:
    """Typed root attributes of an entity document, in model order after the ids."""
    return {name: _READERS[t](doc, path) for name, (path, t) in ENTITY_FIELDS.items()}


def stg_entities(parsed: DataFrame) -> DataFrame:
    """One typed row per stored entity document."""
    spec = {**ENTITY_FIELDS, "source_edited_at": ("$.editDate", "timestamp")}
    flat = flatten(parsed.withColumnRenamed("_loaded_at", "loaded_at"), "doc", spec,
                   keep=["ce_id", "id_340b", "loaded_at"])
    return flat.select("ce_id", "id_340b", *ENTITY_FIELDS, "loaded_at", "source_edited_at")


def _address_struct(kind: str, a: Column) -> Column:
    fields = [F.lit(kind).alias("address_type")]
    fields += [text_at(a, p).alias(n) for n, p in ADDRESS_FIELDS.items()]
    fields.append((text_at(a, "$.organization") if kind == "billing" else F.lit(None).cast("string")).alias("organization"))
    flag = F.try_variant_get(a, "$.is340BStreetAddress", "boolean") if kind == "shipping" else F.lit(False)
    fields.append(flag.alias("is_340b_street_address"))
    return F.struct(*fields)


def address_items(doc: Column) -> Column:
    """Billing and street address (always, even when missing) plus each shipping element."""
    return F.concat(
        F.array(_address_struct("billing", value_at(doc, "$.billingAddress"))),
        F.array(_address_struct("street", value_at(doc, "$.streetAddress"))),
        F.transform(elements_at(doc, "$.shippingAddresses"), lambda a: _address_struct("shipping", a)),
    )


def stg_addresses(parsed: DataFrame, run_ts: str = RUN_TS) -> DataFrame:
    """Billing, street and shipping addresses stacked, one generator over one scan."""
    rows = parsed.select("ce_id", "id_340b", "_loaded_at", F.inline(address_items(F.col("doc"))))
    return rows.select(
        surrogate_key("ce_id", "address_type", "address_line1").alias("address_id"),
        "ce_id", "id_340b", "address_type", *ADDRESS_FIELDS, "organization",
        "is_340b_street_address",
        F.col("_loaded_at").alias("loaded_at"),
        ts_lit(run_ts).alias("dbt_loaded_at"),
    )


def _contact_struct(kind: str, c: Column) -> Column:
    ext = text_at(c, "$.phoneNumberExtension") if kind == "primary_contact" else F.lit(None).cast("string")
    return F.struct(
        F.lit(kind).alias("contact_type"),
        text_at(c, "$.name").alias("contact_name"),
        text_at(c, "$.title").alias("contact_title"),
        text_at(c, "$.phoneNumber").alias("phone_number"),
        ext.alias("phone_extension"),
    )


def contact_items(doc: Column) -> Column:
    """The authorizing official and the primary contact, skipping nameless ones."""
    both = F.array(
        _contact_struct("authorizing_official", value_at(doc, "$.authorizingOfficial")),
        _contact_struct("primary_contact", value_at(doc, "$.primaryContact")),
    )
    return F.filter(both, lambda c: c["contact_name"].isNotNull())


def stg_contacts(parsed: DataFrame, run_ts: str = RUN_TS) -> DataFrame:
    rows = parsed.select("ce_id", "id_340b", "_loaded_at", F.inline(contact_items(F.col("doc"))))
    return rows.select(
        surrogate_key("ce_id", "contact_type", "contact_name").alias("contact_id"),
        "ce_id", "id_340b", "contact_type", "contact_name", "contact_title",
        "phone_number", "phone_extension", "_loaded_at",
        ts_lit(run_ts).alias("dbt_loaded_at"),
    )


def id_items(doc: Column, array_path: str, number_field: str, root_field: str) -> Column:
    """Array elements plus the root value with the root state; NULL numbers dropped."""
    def item(v: Column, num_path: str, state: Column) -> Column:
        return F.struct(text_at(v, num_path).alias("number"), state.alias("state"))

    from_array = F.transform(
        elements_at(doc, array_path), lambda e: item(e, f"$.{number_field}", text_at(e, "$.state"))
    )
    from_root = F.array(item(doc, f"$.{root_field}", text_at(doc, "$.state")))
    return F.filter(F.concat(from_array, from_root), lambda x: x["number"].isNotNull())


def medicaid_items(doc: Column) -> Column:
    return id_items(doc, "$.medicaidNumbers", "medicaidNumber", "medicaidNumber")


def npi_items(doc: Column) -> Column:
    return id_items(doc, "$.npiNumbers", "npiNumber", "npiNumber")


def stg_medicaid(parsed: DataFrame, run_ts: str = RUN_TS) -> DataFrame:
    doc = F.col("doc")
    contacts = {
        "auth_official_name": "$.authorizingOfficial.name",
        "auth_official_phone": "$.authorizingOfficial.phoneNumber",
        "auth_official_title": "$.authorizingOfficial.title",
        "primary_contact_name": "$.primaryContact.name",
        "primary_contact_phone": "$.primaryContact.phoneNumber",
        "primary_contact_phone_ext": "$.primaryContact.phoneNumberExtension",
        "primary_contact_title": "$.primaryContact.title",
    }
    rows = parsed.select(
        "ce_id", "id_340b", "_loaded_at",
        *[text_at(doc, p).alias(n) for n, p in contacts.items()],
        F.explode(medicaid_items(doc)).alias("m"),
    )
    return rows.select(
        surrogate_key("ce_id", "m.number", "m.state").alias("medicaid_id"),
        "ce_id", "id_340b",
        F.col("m.number").alias("medicaid_number"),
        F.col("m.state").alias("state"),
        *contacts,
        F.col("_loaded_at").alias("loaded_at"),
        ts_lit(run_ts).alias("dbt_loaded_at"),
    )


def stg_npi(parsed: DataFrame, run_ts: str = RUN_TS) -> DataFrame:
    rows = parsed.select("ce_id", "id_340b", "_loaded_at", F.explode(npi_items(F.col("doc"))).alias("n"))
    return rows.select(
        surrogate_key("ce_id", "n.number", "n.state").alias("npi_id"),
        "ce_id", "id_340b",
        F.col("n.number").alias("npi_number"),
        F.col("n.state").alias("state"),
        F.col("_loaded_at").alias("loaded_at"),
        ts_lit(run_ts).alias("dbt_loaded_at"),
    )


def pharmacy_items(doc: Column) -> Column:
    """Contract pharmacies of a document; elements without ``pharmacyId`` are dropped.

    A non-array value gives no elements.
    """
    def item(p: Column) -> Column:
        return F.struct(
            text_at(p, "$.pharmacyId").alias("pharmacy_id"),
            text_at(p, "$.contractId").alias("contract_id"),
            text_at(p, "$.name").alias("pharmacy_name"),
            text_at(p, "$.phoneNumber").alias("phone_number"),
            text_at(p, "$.comments").alias("comments"),
            timestamp_at(p, "$.beginDate").alias("begin_date"),
            timestamp_at(p, "$.certifiedDecertifiedDate").alias("certified_decertified_date"),
            timestamp_at(p, "$.editDate").alias("edit_date"),
            *[text_at(p, "$.address" + path[1:]).alias(n) for n, path in ADDRESS_FIELDS.items()],
        )

    arr = F.coalesce(array_at(doc, "$.contractPharmacies"), F.array().cast("array<variant>"))
    keyed = F.filter(arr, lambda p: text_at(p, "$.pharmacyId").isNotNull())
    return F.transform(keyed, item)


def stg_pharmacies(parsed: DataFrame, run_ts: str = RUN_TS) -> DataFrame:
    rows = parsed.select("ce_id", "id_340b", "_loaded_at", F.inline(pharmacy_items(F.col("doc"))))
    return rows.select(
        surrogate_key("ce_id", "pharmacy_id", "contract_id").alias("contract_pharmacy_id"),
        "ce_id", "id_340b", "pharmacy_id", "contract_id", "pharmacy_name", "phone_number",
        "comments", "begin_date", "certified_decertified_date", "edit_date",
        *ADDRESS_FIELDS, "_loaded_at",
        ts_lit(run_ts).alias("dbt_loaded_at"),
    )
