"""Report models: the participation overview and the organisation analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.columns import elapsed_days, rounded_ratio, sorted_set_keep_null
from registry_lake.operators.relational import classify, with_totals
from registry_lake.plans.intermediate import with_entity
from registry_lake.plans.marts import fact_provider_participation
from registry_lake.plans.staging import AS_OF, RUN_TS, medicaid_items, pharmacy_items

HIGH, MODERATE, LIMITED = "High Potential", "Moderate Potential", "Limited Potential"


def participation_overview_from_fact(fact: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Potential tier, tenure and report-wide tier totals of participating entities.

    Sorted by tier as text (High, Limited, Moderate), then by days in the
    programme, longest first with unknown tenure ahead.
    """
    both = F.col("has_both_medicaid_and_npi")
    states = F.col("medicaid_state_count") > 0
    tier = classify([(both & states, HIGH), (both | states, MODERATE)], LIMITED)
    rows = fact.filter(F.col("is_participating")).select(
        "id_340b", "is_participating", "primary_state",
        tier.alias("mission_alignment_category"),
        "medicaid_id_count", "medicaid_state_count", "npi_count", "npi_state_count",
        elapsed_days("participating_start_date", "termination_date", as_of).alias("days_in_program"),
        "first_participation_date", "latest_source_load",
    )
    cat = F.col("mission_alignment_category")
    out = with_totals(rows, {
        "total_entities_in_report": F.count(F.lit(1)),
        "high_potential_entities": F.count_if(cat == HIGH),
        "moderate_potential_entities": F.count_if(cat == MODERATE),
    })
    return out.orderBy(cat.asc(), F.col("days_in_program").desc_nulls_first())


def participation_overview(parsed: DataFrame, as_of: str = AS_OF, run_ts: str = RUN_TS) -> DataFrame:
    return participation_overview_from_fact(fact_provider_participation(parsed, as_of, run_ts), as_of)


def organization_analysis(parsed: DataFrame) -> DataFrame:
    """Footprint of each participating organisation name, repeated per (name, type, state).

    Three rollups by name (sites, Medicaid numbers, pharmacies) are built apart
    and joined, so children of one kind never multiply those of another. Each
    rollup deduplicates (name, value) pairs before collecting, so the largest
    organisation's lists are built from distinct values only.
    """
    doc = F.col("doc")
    sites = with_entity(
        parsed, medicaid_items(doc).alias("_m"), pharmacy_items(doc).alias("_p")
    ).filter(F.col("is_participating") & F.col("entity_name").isNotNull())

    site_roll = sites.groupBy("entity_name").agg(
        F.count_distinct("ce_id").alias("location_count"),
        sorted_set_keep_null("id_340b").alias("id_340b_list"),
    )

    def child_rollup(items: str, value: str, total: str, count: str, states: str) -> DataFrame:
        # A site without children contributes one NULL state, as an outer join would.
        rows = sites.select("entity_name", F.explode_outer(items).alias("_c")).select(
            "entity_name", F.col(f"_c.{value}").alias("value"), F.col("_c.state").alias("state")
        )
        return rows.groupBy("entity_name").agg(
            F.count_distinct("value").alias(total),
            F.count_distinct("state").alias(count),
            sorted_set_keep_null("state").alias(states),
        )

    med = child_rollup("_m", "number", "total_medicaid_ids", "medicaid_state_count", "medicaid_states")
    pha = child_rollup("_p", "pharmacy_id", "total_pharmacies", "pharmacy_state_count", "pharmacy_states")
    names = (
        site_roll.join(med, "entity_name").join(pha, "entity_name")
        .filter(F.col("total_medicaid_ids") > 0)
    )
    grain = sites.select("entity_name", "entity_type", "primary_state").distinct()
    out = grain.join(names, "entity_name").select(
        "entity_name", "entity_type", "primary_state", "location_count",
        F.size("id_340b_list").alias("id_340b_count"),
        "id_340b_list", "total_medicaid_ids", "medicaid_state_count", "medicaid_states",
        "total_pharmacies", "pharmacy_state_count", "pharmacy_states",
        rounded_ratio("total_pharmacies", "location_count").alias("pharmacies_per_location"),
        rounded_ratio("total_medicaid_ids", "location_count").alias("medicaid_ids_per_location"),
    )
    return out.orderBy(
        F.col("medicaid_state_count").desc(), F.col("pharmacy_state_count").desc(),
        F.col("location_count").desc(),
    )
