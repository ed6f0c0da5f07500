"""Network views of the registry: chain pharmacies, and entities linked by the people they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.columns import rounded_ratio
from registry_lake.operators.graph import connected_components
from registry_lake.operators.relational import with_totals
from registry_lake.plans.marts import contact_key


def pharmacy_chain_reach(pharmacies: DataFrame) -> DataFrame:
    """Per pharmacy id: contracting entities, contracts, states and share of all contracts.

    Chain pharmacies contract with many entities, so a few ids hold a large
    share of all contracts. The aggregation is combined in each map task and the
    distinct counts go through Spark's distinct-aggregate rewrite, so the largest
    chain is spread like any other. Sorted by entities, then contracts, both
    descending, then by id.
    """
    g = pharmacies.groupBy("pharmacy_id").agg(
        F.count_distinct("ce_id").alias("entities"),
        F.count(F.lit(1)).alias("contracts"),
        F.count_distinct("state").alias("states"),
        F.min("begin_date").alias("first_contract_date"),
        F.max("begin_date").alias("most_recent_contract_date"),
    )
    g = with_totals(g, {"_all": F.sum("contracts")})
    return g.select(
        "pharmacy_id", "entities", "contracts", "states", "first_contract_date", "most_recent_contract_date",
        rounded_ratio(F.col("contracts") * 100, "_all", "decimal(7,2)").alias("contract_share_pct"),
    ).orderBy(F.col("entities").desc(), F.col("contracts").desc(), F.col("pharmacy_id").asc())


def shared_contacts(dim_contacts: DataFrame) -> DataFrame:
    """Current version of every person who serves more than one entity, most entities first."""
    cur = dim_contacts.filter(F.col("is_current") & (F.col("entity_count") > 1))
    return cur.select(
        "contact_key", "contact_name", "contact_title", "phone_number", "roles", "entity_count", "entity_ids",
        "entity_340b_ids",
    ).orderBy(F.col("entity_count").desc(), F.col("contact_key").asc())


def provider_networks(entities: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per entity its network: all entities it is linked to by shared contact people, however indirectly.

    ``network_id`` is the network's lowest ``ce_id``; ``network_entities`` and
    ``network_people`` count its entities and the different people among their staged
    contacts. Each person links their entities to the first one only, so somebody who
    serves very many entities makes one link an entity, not one a pair.
    """
    serves = contacts.select("ce_id", contact_key().alias("contact_key")).distinct()
    people = serves.groupBy("contact_key").agg(F.min("ce_id").alias("first"))
    links = serves.join(people, "contact_key").filter("ce_id <> first").select("ce_id", "first")
    networks = connected_components(links, "ce_id", "first").toDF("ce_id", "network_id")

    def placed(df: DataFrame) -> DataFrame:
        return df.join(networks, "ce_id", "left").withColumn("network_id", F.coalesce("network_id", "ce_id"))

    members = placed(entities.select("ce_id").distinct())
    sizes = members.groupBy("network_id").agg(F.count(F.lit(1)).alias("network_entities"))
    known = placed(people.select(F.col("first").alias("ce_id"))).groupBy("network_id").agg(F.count(F.lit(1)).alias("network_people"))
    return members.join(sizes, "network_id").join(known, "network_id", "left").select(
        "ce_id", "network_id", "network_entities", F.coalesce("network_people", F.lit(0)).cast("bigint").alias("network_people")
    )
