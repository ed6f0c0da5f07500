"""Rebuild warehouse layers: each model fully replaced in its layer folder.

Staging is written first. Besides the six flat models it holds
``stg_documents``, the stored documents parsed once into a variant column, so
later layers read parsed documents instead of parsing JSON text again. Every
later layer reads only tables written by the layers before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from registry_lake.plans import intermediate as I
from registry_lake.plans import marts as M
from registry_lake.plans import reports as R
from registry_lake.plans import staging as S
from registry_lake.sources.warehouse import Warehouse

DOCUMENTS = "stg_documents"

STAGING: dict[str, Callable[[DataFrame], DataFrame]] = {
    "stg_entities": S.stg_entities,
    "stg_addresses": S.stg_addresses,
    "stg_contacts": S.stg_contacts,
    "stg_medicaid": S.stg_medicaid,
    "stg_npi": S.stg_npi,
    "stg_pharmacies": S.stg_pharmacies,
}
INTERMEDIATE: dict[str, Callable[[DataFrame], DataFrame]] = {
    "entities_with_addresses": I.entities_with_addresses,
    "entities_with_contacts": I.entities_with_contacts,
    "entities_with_medicaid": I.entities_with_medicaid,
    "entities_with_npi": I.entities_with_npi,
    "entities_with_pharmacies": I.entities_with_pharmacies,
}


def build_staging(wh: Warehouse, raw: DataFrame) -> dict[str, DataFrame]:
    docs = wh.materialize(S.parse_raw(raw), "staging", DOCUMENTS)
    return {name: wh.materialize(fn(docs), "staging", name) for name, fn in STAGING.items()}


def build_intermediate(wh: Warehouse) -> dict[str, DataFrame]:
    docs = wh.read_model("staging", DOCUMENTS)
    return {name: wh.materialize(fn(docs), "intermediate", name) for name, fn in INTERMEDIATE.items()}


def build_marts(wh: Warehouse) -> dict[str, DataFrame]:
    docs = wh.read_model("staging", DOCUMENTS)
    return {
        "dim_entities": wh.materialize(M.dim_entities(docs), "marts", "dim_entities"),
        "dim_contacts": wh.materialize(
            M.dim_contacts_from_contacts(wh.read_model("staging", "stg_contacts")), "marts", "dim_contacts"),
        "dim_location": wh.materialize(
            M.dim_location_from_addresses(wh.read_model("staging", "stg_addresses")), "marts", "dim_location"),
        "fact_pharmacy_relationships": wh.materialize(
            M.fact_pharmacy_relationships(docs), "marts", "fact_pharmacy_relationships"),
        "fact_provider_participation": wh.materialize(
            M.fact_provider_participation(docs), "marts", "fact_provider_participation"),
    }


def build_reports(wh: Warehouse) -> dict[str, DataFrame]:
    docs = wh.read_model("staging", DOCUMENTS)
    fact = wh.read_model("marts", "fact_provider_participation")
    return {
        "participation_overview": wh.materialize(
            R.participation_overview_from_fact(fact), "reports", "participation_overview"),
        "organization_analysis": wh.materialize(R.organization_analysis(docs), "reports", "organization_analysis"),
    }


def build_summary(wh: Warehouse, built: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """One row per written table: layer, name, path and the row count observed while writing."""
    rows = [
        (layer, name, wh.table_path(layer, name), wh.row_counts[(layer, name)])
        for layer, tables in built.items() for name in tables
    ]
    return wh.spark.createDataFrame(rows, "layer string, table_name string, path string, rows bigint")


def build_layers(wh: Warehouse, raw: DataFrame, upto: str) -> dict[str, dict[str, DataFrame]]:
    """Build staging and every later layer up to and including ``upto``."""
    order = ["staging", "intermediate", "marts", "reports"]
    built = {"staging": build_staging(wh, raw)}
    steps = {"intermediate": build_intermediate, "marts": build_marts, "reports": build_reports}
    for layer in order[1:order.index(upto) + 1]:
        if layer == "reports" and "marts" not in built:
            built["marts"] = build_marts(wh)
        built[layer] = steps[layer](wh)
    return built


def build_and_read(wh: Warehouse, raw: DataFrame, upto: str = "reports") -> dict[str, DataFrame]:
    """Build the layers up to ``upto`` and read every model back as any later reader finds it, stored types included."""
    built = build_layers(wh, raw, upto)
    stored = Warehouse(wh.spark, wh.root)
    return {name: stored.read_model(layer, name) for layer, tables in built.items() for name in tables}
