"""Monitoring views: the compliance status of every entity, and service gaps by state.

Everything an entity is judged by lies in its own document, so both views work
inside the row; only the per-state counts are grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.columns import US_STATE_CODES, midnight, state_region
from registry_lake.functions.json import text_at
from registry_lake.operators.relational import computed_once
from registry_lake.plans.staging import AS_OF, entity_columns, medicaid_items, pharmacy_items


def compliance_monitor(parsed: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Certification and participation status of every entity, participating or not.

    ``status_conflict`` marks entities whose participation contradicts their termination
    date. A contract is uncertified if none of its entries was certified by ``as_of``.
    """
    doc, now = F.col("doc"), midnight(as_of)
    fields = entity_columns(doc)
    names = ["entity_name", "is_participating", "certified_date", "termination_date"]
    contracts = F.transform(pharmacy_items(doc), lambda p: F.struct(
        F.struct(p["pharmacy_id"], p["contract_id"]).alias("contract"),
        F.coalesce(p["certified_decertified_date"] <= now, F.lit(False)).alias("certified"),
    ))
    rows = computed_once(parsed.select("ce_id", "id_340b", *[fields[n].alias(n) for n in names], contracts.alias("listed")))
    ended = F.coalesce(F.col("termination_date") <= now, F.lit(False))
    total = F.size(F.array_distinct(F.col("listed.contract")))
    certified = F.size(F.array_distinct(F.filter("listed", lambda c: c["certified"])["contract"]))
    return rows.select(
        "ce_id", "id_340b", *names,
        F.timestamp_diff("DAY", F.col("certified_date"), now).alias("days_since_certified"),
        F.coalesce(F.col("is_participating") == ended, F.lit(False)).alias("status_conflict"),
        total.cast("bigint").alias("contracts"), (total - certified).cast("bigint").alias("uncertified_contracts"),
    )


def state_coverage_gaps(parsed: DataFrame) -> DataFrame:
    """Per state: participating entities located there, contract pharmacies, and entities without local service.

    An entity is located where its street address is. Every state, DC and inhabited
    territory has a row. Letter case of states doesn't matter.
    """
    doc = F.col("doc")
    rows = computed_once(parsed.filter(entity_columns(doc)["is_participating"]).select(
        F.upper(text_at(doc, "$.streetAddress.state")).alias("home"),
        F.transform(pharmacy_items(doc), lambda p: F.struct(F.upper(p["state"]).alias("state"), p["pharmacy_id"])).alias("pharmacies"),
        F.transform(medicaid_items(doc), lambda m: F.upper(m["state"])).alias("medicaid_states"),
    ))

    def without(states: str) -> Column:
        return F.count_if(~F.exists(states, lambda s: s.eqNullSafe(F.col("home"))))

    located = rows.filter(F.col("home").isNotNull()).groupBy(F.col("home").alias("state_code")).agg(
        F.count(F.lit(1)).alias("located_entities"),
        without("pharmacies.state").alias("entities_without_local_pharmacy"),
        without("medicaid_states").alias("entities_without_local_medicaid"),
    )
    pharmacies = rows.select(F.inline("pharmacies")).groupBy(F.col("state").alias("state_code")).agg(
        F.count_distinct("pharmacy_id").alias("pharmacies")
    )
    states = parsed.sparkSession.createDataFrame([(code,) for code in US_STATE_CODES], "state_code string")
    counts = ["located_entities", "pharmacies", "entities_without_local_pharmacy", "entities_without_local_medicaid"]
    return states.join(located, "state_code", "left").join(pharmacies, "state_code", "left").select(
        "state_code", state_region("state_code").alias("region"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    )
