"""Mart models: three dimensions and two month-stamped facts under hash keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.columns import (
    BEGINNING_OF_TIME,
    END_OF_TIME,
    distinct_count,
    in_delimited_list,
    midnight,
    month_start,
    normalize_text,
    null_if_end_of_time,
    safe_percentage,
    sorted_list,
    state_region,
    strip_first_non_digit,
    surrogate_key,
    ts_lit,
    zip5,
    zip9,
)
from registry_lake.operators.relational import (
    latest_per_key,
    number_versions,
    require,
    stamp_current,
    tie_break,
)
from registry_lake.plans.intermediate import (
    address_pivot_columns,
    contact_pivot_columns,
    pharmacy_rollup,
    with_entity,
)
from registry_lake.plans.staging import (
    AS_OF,
    RUN_TS,
    address_items,
    contact_items,
    medicaid_items,
    npi_items,
    pharmacy_items,
    stg_addresses,
    stg_contacts,
)

def latest_first() -> list:
    """Newest load first, then newest edit with unknown edits ahead."""
    return [F.col("loaded_at").desc(), F.col("source_edited_at").desc_nulls_first()]


def dim_entities(parsed: DataFrame, run_ts: str = RUN_TS) -> DataFrame:
    """Latest row per entity with its billing address and main contacts.

    Address and contact columns are taken from the entity's own document before
    the latest-row window, so only narrow typed columns are shuffled.
    """
    doc = F.col("doc")
    wide = with_entity(parsed, address_items(doc).alias("_addr"), contact_items(doc).alias("_ct"))
    wide = wide.select("*", *address_pivot_columns(F.col("_addr")), *contact_pivot_columns(F.col("_ct")))
    latest = latest_per_key(wide.drop("_addr", "_ct"), ["ce_id"], latest_first())
    out = latest.select(
        surrogate_key("ce_id").alias("entity_key"),
        "ce_id", "id_340b", "entity_name", "entity_type", "sub_name", "is_participating",
        "participating_start_date", "grant_number", "primary_state", "certified_date",
        "termination_date", "termination_reason",
        "billing_address_line1", "billing_city", "billing_state", "billing_zip",
        "authorizing_official_name", "authorizing_official_title",
        "primary_contact_name", "primary_contact_title",
        "loaded_at", "source_edited_at",
    )
    return stamp_current(out, run_ts)


def contact_key() -> Column:
    """The person behind a staged contact: equal for one normalised name and phone number."""
    return surrogate_key(normalize_text("contact_name"), strip_first_non_digit("phone_number"))


def dim_contacts(parsed: DataFrame, run_ts: str = RUN_TS) -> DataFrame:
    return dim_contacts_from_contacts(stg_contacts(parsed, run_ts), run_ts)


def dim_contacts_from_contacts(contacts: DataFrame, run_ts: str = RUN_TS) -> DataFrame:
    """People matched across entities on normalised name and phone, with versions.

    A version is a distinct spelling of the person's details at one load time.
    Role and entity figures cover all of a person's rows, not one version.
    """
    c = contacts.withColumn("contact_key", contact_key())
    detail = ["contact_name", "contact_title", "phone_number", "phone_extension"]
    versions = c.select("contact_key", *detail, "_loaded_at", "dbt_loaded_at").distinct()
    versions = number_versions(
        versions, ["contact_key"], [F.col("_loaded_at").asc(), *tie_break(detail)], "_loaded_at"
    )
    roles = F.array_sort(F.collect_set("contact_type"))
    people = c.groupBy("contact_key").agg(
        roles.alias("_roles"),
        F.array_sort(F.collect_set("ce_id")).alias("_ids"),
        F.array_sort(F.collect_set("id_340b")).alias("_ids340"),
    )
    people = people.select(
        "contact_key",
        F.array_join("_roles", ", ").alias("roles"),
        F.size("_roles").cast("bigint").alias("role_count"),
        F.size("_ids").cast("bigint").alias("entity_count"),
        F.array_join(F.transform("_ids", lambda x: x.cast("string")), ", ").alias("entity_ids"),
        F.array_join("_ids340", ", ").alias("entity_340b_ids"),
        F.array_contains("_roles", "authorizing_official").alias("is_authorizing_official"),
        F.array_contains("_roles", "primary_contact").alias("is_primary_contact"),
    )
    return versions.join(people, "contact_key").select(
        "contact_key", *detail, "version_sequence", "roles", "role_count", "entity_count",
        "entity_ids", "entity_340b_ids", "is_authorizing_official", "is_primary_contact",
        "valid_from", "valid_to", "is_current", "_loaded_at", "dbt_loaded_at",
        ts_lit(run_ts).alias("model_loaded_at"),
    )


def dim_location(parsed: DataFrame, run_ts: str = RUN_TS) -> DataFrame:
    return dim_location_from_addresses(stg_addresses(parsed, run_ts), run_ts)


def dim_location_from_addresses(addresses: DataFrame, run_ts: str = RUN_TS) -> DataFrame:
    """Addresses merged on a normalised form; the commonest spelling of each part wins.

    The raw state is part of the grain, so ``va`` and ``VA`` give two rows with
    one location key.
    """
    a = addresses
    key = ["address_id", "ce_id", "address_type"]
    rest = [c for c in a.columns if c not in key and c != "loaded_at"]
    a = latest_per_key(a, key, [F.col("loaded_at").desc(), *tie_break(rest)])
    a = require(a, ["address_line1", "city", "state", "zip"])
    a = a.withColumns({
        "_line1": normalize_text("address_line1"),
        "_city": F.trim(F.lower("city")),
        "_state": F.upper("state"),
        "_zip": strip_first_non_digit("zip"),
    })
    g = a.groupBy("_line1", "_city", "_state", "_zip", "state").agg(
        F.mode("address_line1", True).alias("address_line1"),
        F.mode("address_line2", True).alias("address_line2"),
        F.mode("city", True).alias("city"),
        F.count_distinct("address_id").alias("source_address_count"),
        F.min("loaded_at").alias("first_seen_at"),
        F.max("loaded_at").alias("last_seen_at"),
    )
    out = g.select(
        surrogate_key("_line1", "_city", "_state", "_zip").alias("location_key"),
        "address_line1", "address_line2", "city",
        F.col("state").alias("state_code"),
        zip5("_zip").alias("zip5"),
        zip9("_zip").alias("zip9"),
        state_region("state").alias("region"),
        "source_address_count", "first_seen_at", "last_seen_at",
        ts_lit(run_ts).alias("dbt_loaded_at"),
        ts_lit(run_ts).alias("model_loaded_at"),
    )
    return stamp_current(out, run_ts)


def fact_pharmacy_relationships(parsed: DataFrame, as_of: str = AS_OF, run_ts: str = RUN_TS) -> DataFrame:
    """Monthly pharmacy metrics per participating entity, with the active share.

    Active contracts are certified at or before midnight of ``as_of``; counts are
    zero-filled, and without pharmacies the month is NULL.
    """
    df = with_entity(parsed, pharmacy_items(F.col("doc")).alias("_p")).filter(F.col("is_participating"))
    p = F.col("_p")
    roll = pharmacy_rollup(p, as_of)
    cutoff = midnight(as_of)
    active = F.filter(p, lambda x: x["certified_decertified_date"].isNotNull()
                      & (x["certified_decertified_date"] <= cutoff))
    active_count = distinct_count(F.transform(active, lambda x: x["pharmacy_id"])).cast("bigint")
    zero = F.lit(0).cast("bigint")
    out = df.select(
        "ce_id",
        roll["snapshot_date"].alias("date_key"),
        F.coalesce(roll["total_pharmacies"], zero).alias("total_pharmacies"),
        F.coalesce(roll["recently_certified_pharmacies"], zero).alias("recently_certified_pharmacies"),
        F.coalesce(roll["unique_pharmacy_cities"], zero).alias("unique_pharmacy_cities"),
        F.coalesce(roll["unique_pharmacy_states"], zero).alias("unique_pharmacy_states"),
        roll["pharmacy_states"].alias("pharmacy_states"),
        roll["first_contract_date"].alias("first_contract_date"),
        roll["most_recent_contract_date"].alias("most_recent_contract_date"),
        active_count.alias("active_pharmacy_count"),
    )
    out = out.select(
        surrogate_key("ce_id", "date_key").alias("pharmacy_relationship_key"),
        surrogate_key("ce_id").alias("entity_key"),
        "date_key", "total_pharmacies", "recently_certified_pharmacies", "unique_pharmacy_cities",
        "unique_pharmacy_states", "pharmacy_states", "first_contract_date", "most_recent_contract_date",
        "active_pharmacy_count",
        safe_percentage("active_pharmacy_count", "total_pharmacies").alias("active_pharmacy_percentage"),
    )
    return stamp_current(out, run_ts)


def fact_provider_participation(parsed: DataFrame, as_of: str = AS_OF, run_ts: str = RUN_TS) -> DataFrame:
    """Monthly Medicaid and NPI reach per entity, coverage flags and participation dates.

    As in the registry's own model, ``first_participation_date`` is the greatest
    and ``last_participation_date`` the least of the programme date and the child
    load times, whatever the names suggest.
    """
    doc = F.col("doc")
    df = with_entity(parsed, medicaid_items(doc).alias("_m"), npi_items(doc).alias("_n"))
    m, n = F.col("_m"), F.col("_n")
    m_loaded = F.when(F.size(m) > 0, F.col("loaded_at"))
    n_loaded = F.when(F.size(n) > 0, F.col("loaded_at"))
    wide = df.select(
        "ce_id", "id_340b", "primary_state", "is_participating", "participating_start_date",
        "certified_date", "termination_date", "loaded_at", "source_edited_at",
        distinct_count(F.transform(m, lambda x: x["number"])).cast("bigint").alias("medicaid_id_count"),
        distinct_count(F.transform(m, lambda x: x["state"])).cast("bigint").alias("medicaid_state_count"),
        sorted_list(F.transform(m, lambda x: x["state"])).alias("medicaid_states"),
        distinct_count(F.transform(n, lambda x: x["number"])).cast("bigint").alias("npi_count"),
        distinct_count(F.transform(n, lambda x: x["state"])).cast("bigint").alias("npi_state_count"),
        sorted_list(F.transform(n, lambda x: x["state"])).alias("npi_states"),
        m_loaded.alias("_m_loaded"),
        n_loaded.alias("_n_loaded"),
    )
    latest = latest_per_key(wide, ["ce_id"], latest_first())
    eot, bot = ts_lit(END_OF_TIME), ts_lit(BEGINNING_OF_TIME)
    out = latest.select(
        surrogate_key("ce_id").alias("entity_key"),
        month_start(as_of).alias("date_key"),
        "ce_id", "id_340b", "primary_state",
        "medicaid_id_count", "medicaid_state_count", "medicaid_states",
        "npi_count", "npi_state_count", "npi_states",
        ((F.col("medicaid_id_count") > 0) & (F.col("npi_count") > 0)).alias("has_both_medicaid_and_npi"),
        in_delimited_list("primary_state", "medicaid_states").alias("primary_state_has_medicaid"),
        in_delimited_list("primary_state", "npi_states").alias("primary_state_has_npi"),
        F.greatest("participating_start_date", "_m_loaded", "_n_loaded").alias("first_participation_date"),
        null_if_end_of_time(F.least(F.coalesce("termination_date", eot), "_m_loaded", "_n_loaded"))
        .alias("last_participation_date"),
        "is_participating", "participating_start_date", "certified_date", "termination_date",
        F.greatest("loaded_at", F.coalesce("_m_loaded", bot), F.coalesce("_n_loaded", bot))
        .alias("latest_source_load"),
        "source_edited_at",
        ts_lit(run_ts).alias("dbt_loaded_at"),
    )
    return stamp_current(out, run_ts)
