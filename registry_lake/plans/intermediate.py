"""Intermediate models: each entity widened with a pivot or a rollup of its children.

An entity's addresses, contacts, Medicaid numbers, NPIs and pharmacies all come
from its own stored document, which the raw table holds once per ``ce_id``. The
rollups are therefore computed inside each row with higher-order array
functions. That gives the same result as grouping the staged child rows and
joining them back, without a shuffle or a join. This matters at scale, because
the largest organisation carries most of the children.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.columns import (
    distinct_count,
    month_start,
    recent_since,
    sorted_list,
    ts_lit,
)
from registry_lake.plans.staging import (
    ADDRESS_FIELDS,
    AS_OF,
    RUN_TS,
    address_items,
    contact_items,
    entity_columns,
    medicaid_items,
    npi_items,
    pharmacy_items,
)
from registry_lake.functions.json import text_at, timestamp_at

ENTITY_HEAD = [
    "ce_id", "id_340b", "entity_name", "entity_type", "sub_name", "is_participating",
    "participating_start_date", "grant_number", "medicaid_number", "certified_date",
    "termination_date", "termination_reason", "primary_state",
]
PARTICIPANT_HEAD = [
    "ce_id", "id_340b", "entity_name", "entity_type", "is_participating", "participating_start_date",
]


def _field_max(items: Column, kind_field: str, kind: str, field: str) -> Column:
    """Largest non-NULL ``field`` among the items of one kind (binary text order)."""
    of_kind = F.filter(items, lambda x: x[kind_field] == kind)
    return F.array_max(F.transform(of_kind, lambda x: x[field]))


def with_entity(parsed: DataFrame, *extra: Column) -> DataFrame:
    """Stored rows with typed root attributes, plus any extra per-row columns."""
    doc = F.col("doc")
    cols = entity_columns(doc)
    return parsed.select(
        "ce_id", "id_340b", *[c.alias(n) for n, c in cols.items()],
        F.col("_loaded_at").alias("loaded_at"),
        timestamp_at(doc, "$.editDate").alias("source_edited_at"),
        *extra,
    )


def address_pivot_columns(items: Column) -> list[Column]:
    out = []
    for kind in ("billing", "shipping", "street"):
        fields = list(ADDRESS_FIELDS) + (["organization"] if kind == "billing" else [])
        out += [_field_max(items, "address_type", kind, f).alias(f"{kind}_{f}") for f in fields]
        if kind == "shipping":
            out.append(_field_max(items, "address_type", "shipping", "is_340b_street_address")
                       .alias("shipping_is_340b_address"))
    return out


def entities_with_addresses(parsed: DataFrame) -> DataFrame:
    """Every entity with its billing, shipping and street address fields pivoted.

    Each column is the largest value among that type's addresses, column by
    column, so one output address may mix several shipping addresses.
    """
    df = with_entity(parsed, address_items(F.col("doc")).alias("_addr"))
    return df.select(*ENTITY_HEAD, *address_pivot_columns(F.col("_addr")), "loaded_at", "source_edited_at")


def contact_pivot_columns(items: Column) -> list[Column]:
    fields = {"name": "contact_name", "phone": "phone_number", "title": "contact_title",
              "phone_ext": "phone_extension"}
    return [
        _field_max(items, "contact_type", kind, src).alias(f"{kind}_{name}")
        for kind in ("authorizing_official", "primary_contact")
        for name, src in fields.items()
    ]


def entities_with_contacts(parsed: DataFrame) -> DataFrame:
    """Every entity with its authorizing official and primary contact pivoted."""
    df = with_entity(parsed, contact_items(F.col("doc")).alias("_ct"))
    return df.select(*ENTITY_HEAD, *contact_pivot_columns(F.col("_ct")), "loaded_at", "source_edited_at")


def entities_with_medicaid(parsed: DataFrame, run_ts: str = RUN_TS) -> DataFrame:
    """Participating entities with counts and lists of their Medicaid numbers.

    An entity without Medicaid numbers gets NULL, not 0, in all five metrics.
    """
    doc = F.col("doc")
    df = with_entity(
        parsed,
        medicaid_items(doc).alias("_m"),
        text_at(doc, "$.primaryContact.name").alias("_pc_name"),
        text_at(doc, "$.primaryContact.title").alias("_pc_title"),
    ).filter(F.col("is_participating"))
    m = F.col("_m")
    has = F.size(m) > 0
    return df.select(
        *PARTICIPANT_HEAD,
        F.when(has, distinct_count(F.transform(m, lambda x: x["number"]))).cast("bigint").alias("total_medicaid_numbers"),
        F.when(has, distinct_count(F.transform(m, lambda x: x["state"]))).cast("bigint").alias("unique_medicaid_states"),
        F.when(has, sorted_list(F.transform(m, lambda x: x["state"]))).alias("medicaid_states"),
        F.when(has, F.col("_pc_name")).alias("medicaid_contact_names"),
        F.when(has, F.col("_pc_title")).alias("medicaid_contact_titles"),
        "loaded_at", "source_edited_at",
        ts_lit(run_ts).alias("dbt_loaded_at"),
    )


def entities_with_npi(parsed: DataFrame) -> DataFrame:
    """Participating entities fanned out by NPI; one NULL row when there is none.

    An NPI row matches its entity on ``ce_id`` and ``id_340b``, so an entity with a
    NULL ``id_340b`` matches none.
    """
    df = with_entity(parsed, npi_items(F.col("doc")).alias("_n")).filter(F.col("is_participating"))
    matched = F.when(F.col("id_340b").isNotNull(), F.col("_n"))
    return df.select(
        *PARTICIPANT_HEAD, "grant_number", "loaded_at", "source_edited_at",
        F.explode_outer(matched).alias("_npi"),
    ).select(
        *PARTICIPANT_HEAD, "grant_number",
        F.col("_npi.number").alias("npi_number"),
        F.col("_npi.state").alias("npi_state"),
        "loaded_at", "source_edited_at",
    )


def pharmacy_rollup(items: Column, as_of: str) -> dict[str, Column]:
    """Per-entity pharmacy network metrics; NULL when the entity has no pharmacy."""
    def ids(xs: Column) -> Column:
        return F.transform(xs, lambda x: x["pharmacy_id"])

    since = recent_since(as_of, 90)
    recent = F.filter(items, lambda x: x["certified_decertified_date"] > since)
    has = F.size(items) > 0
    return {
        "total_pharmacies": F.when(has, distinct_count(ids(items))).cast("bigint"),
        "recently_certified_pharmacies": F.when(has, distinct_count(ids(recent))).cast("bigint"),
        "first_contract_date": F.array_min(F.transform(items, lambda x: x["begin_date"])),
        "most_recent_contract_date": F.array_max(F.transform(items, lambda x: x["begin_date"])),
        "unique_pharmacy_cities": F.when(has, distinct_count(F.transform(items, lambda x: x["city"]))).cast("bigint"),
        "unique_pharmacy_states": F.when(has, distinct_count(F.transform(items, lambda x: x["state"]))).cast("bigint"),
        "pharmacy_states": sorted_list(F.transform(items, lambda x: x["state"])),
        "snapshot_date": F.when(has, month_start(as_of)),
    }


def entities_with_pharmacies(parsed: DataFrame, as_of: str = AS_OF, run_ts: str = RUN_TS) -> DataFrame:
    """Participating entities with the size, recency and reach of their pharmacy network."""
    df = with_entity(parsed, pharmacy_items(F.col("doc")).alias("_p")).filter(F.col("is_participating"))
    roll = pharmacy_rollup(F.col("_p"), as_of)
    return df.select(
        *PARTICIPANT_HEAD, *[c.alias(n) for n, c in roll.items()],
        "loaded_at", "source_edited_at", ts_lit(run_ts).alias("dbt_loaded_at"),
    )
