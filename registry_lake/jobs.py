"""Runnable jobs over a folder of stored tables.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds the stored tables as
``NAME.parquet`` (``raw_entities``, ``entity_feed``, ``load_history``,
``landing_files``). A job returns its result as a DataFrame. Jobs that write
(layer builds, loads, quarantine tables) do so in a fresh folder under the
session's shared checkpoint folder (see :mod:`registry_lake.session`).

Fixed parameters: the warehouse runs as of 2025-03-09 with run time
2025-03-09 06:00:00. Single-file jobs use the first export in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.plans import build as B
from registry_lake.plans import feed as FD
from registry_lake.plans import history as H
from registry_lake.plans import intermediate as I
from registry_lake.plans.landing_load import load_landing_files
from registry_lake.plans import loads as L
from registry_lake.plans import marts as M
from registry_lake.plans import monitoring as MO
from registry_lake.plans import networks as N
from registry_lake.plans import profile as P
from registry_lake.plans import quality as Q
from registry_lake.plans import reports as R
from registry_lake.plans import staging as S
from registry_lake.plans.refresh import refresh_daily
from registry_lake.plans.reach import approx_pharmacy_reach_by_state as _reach
from registry_lake.session import new_run_dir, written_once
from registry_lake.sources import landing as LD
from registry_lake.sources.tables import read_feed, read_landing_files, read_load_history, read_raw, table_path
from registry_lake.sources.warehouse import Warehouse


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.parse_raw(read_raw(spark, data_dir))


# -- staging ------------------------------------------------------------------

def stg_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed root attributes per entity, written as the staging table of entities."""
    wh = Warehouse(spark, new_run_dir(spark, "stg_entities"))
    return wh.materialize(S.stg_entities(_docs(spark, data_dir)), "staging", "stg_entities")


def stg_addresses(spark, data_dir):
    """Billing, street and shipping addresses of every entity, stacked under address ids."""
    return S.stg_addresses(_docs(spark, data_dir))


def stg_contacts(spark, data_dir):
    """Authorizing official and primary contact of every entity, nameless contacts dropped."""
    return S.stg_contacts(_docs(spark, data_dir))


def stg_medicaid(spark, data_dir):
    """Every Medicaid number of every entity (array and root field) with the entity's contacts."""
    return S.stg_medicaid(_docs(spark, data_dir))


def stg_npi(spark, data_dir):
    """Every NPI of every entity, from the array and the root field."""
    return S.stg_npi(_docs(spark, data_dir))


def stg_pharmacies(spark, data_dir):
    """Every contract pharmacy of every entity with its dates and address."""
    return S.stg_pharmacies(_docs(spark, data_dir))


# -- intermediate, marts, reports --------------------------------------------

def entities_with_addresses(spark, data_dir):
    """Every entity with its billing, shipping and street address pivoted into columns."""
    return I.entities_with_addresses(_docs(spark, data_dir))


def entities_with_contacts(spark, data_dir):
    """Every entity with its authorizing official and primary contact pivoted into columns."""
    return I.entities_with_contacts(_docs(spark, data_dir))


def entities_with_medicaid(spark, data_dir):
    """Participating entities with counts and lists of their Medicaid numbers."""
    return I.entities_with_medicaid(_docs(spark, data_dir))


def entities_with_npi(spark, data_dir):
    """Participating entities fanned out by NPI."""
    return I.entities_with_npi(_docs(spark, data_dir))


def entities_with_pharmacies(spark, data_dir):
    """Participating entities with the size, recency and reach of their pharmacy network."""
    return I.entities_with_pharmacies(_docs(spark, data_dir))


def dim_entities(spark, data_dir):
    """Entity dimension: latest record per entity with billing address and main contacts."""
    return M.dim_entities(_docs(spark, data_dir))


def dim_contacts(spark, data_dir):
    """Contact dimension: people matched across entities, with dated versions and roles."""
    return M.dim_contacts(_docs(spark, data_dir))


def dim_location(spark, data_dir):
    """Location dimension: addresses merged on a normalised form, commonest spelling kept."""
    return M.dim_location(_docs(spark, data_dir))


def fact_pharmacy_relationships(spark, data_dir):
    """Monthly pharmacy-network fact per participating entity, with the active share."""
    return M.fact_pharmacy_relationships(_docs(spark, data_dir))


def fact_provider_participation(spark, data_dir):
    """Monthly Medicaid and NPI reach per entity, coverage flags and participation dates."""
    return M.fact_provider_participation(_docs(spark, data_dir))


def participation_overview(spark, data_dir):
    """Potential tier, tenure and tier totals of participating entities, in report order."""
    return R.participation_overview(_docs(spark, data_dir))


def organization_analysis(spark, data_dir):
    """Footprint and per-site ratios of each participating organisation with Medicaid presence."""
    return R.organization_analysis(_docs(spark, data_dir))


def approx_pharmacy_reach_by_state(spark, data_dir):
    """Contracts per pharmacy state with sketched distinct pharmacies and entities."""
    return _reach(S.stg_pharmacies(_docs(spark, data_dir)))


def pharmacy_chain_reach(spark, data_dir):
    """How widely each pharmacy id is shared: entities, contracts, states and contract share."""
    return N.pharmacy_chain_reach(S.stg_pharmacies(_docs(spark, data_dir)))


def shared_contacts(spark, data_dir):
    """Current version of every person serving more than one entity."""
    return N.shared_contacts(M.dim_contacts(_docs(spark, data_dir)))


def provider_networks(spark, data_dir):
    """Every entity with the network it belongs to through shared contact people."""
    docs = _docs(spark, data_dir)
    return N.provider_networks(docs, S.stg_contacts(docs))


def compliance_monitor(spark, data_dir):
    """Certification and participation status of every entity, with conflicting dates and uncertified contracts."""
    return MO.compliance_monitor(_docs(spark, data_dir))


def state_coverage_gaps(spark, data_dir):
    """Per state, participating entities, pharmacies and entities without a pharmacy or Medicaid number there."""
    return MO.state_coverage_gaps(_docs(spark, data_dir))


# -- layer builds -------------------------------------------------------------

def _build(spark: SparkSession, data_dir: str, upto: str, keep: tuple[str, ...]) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, f"{upto}-build"))
    built = B.build_layers(wh, read_raw(spark, data_dir), upto)
    return B.build_summary(wh, {k: v for k, v in built.items() if k in keep})


def warehouse_full_build(spark, data_dir):
    """Rebuild all 18 models layer by layer; one summary row per written table."""
    return _build(spark, data_dir, "reports", ("staging", "intermediate", "marts", "reports"))


def staging_layer_build(spark, data_dir):
    """Rebuild the staging layer (parsed documents and six flat tables)."""
    return _build(spark, data_dir, "staging", ("staging",))


def intermediate_layer_build(spark, data_dir):
    """Rebuild staging, then the five intermediate tables; summary of the intermediate ones."""
    return _build(spark, data_dir, "intermediate", ("intermediate",))


def marts_layer_build(spark, data_dir):
    """Rebuild staging, then the three dimensions and two facts; summary of the marts."""
    return _build(spark, data_dir, "marts", ("marts",))


def reports_layer_build(spark, data_dir):
    """Rebuild every layer up to the two reports; summary of the reports."""
    return _build(spark, data_dir, "reports", ("reports",))


def daily_warehouse_refresh(spark, data_dir):
    """Load every export in arrival order, rebuilding and checking all 18 models after each; their sizes per export."""
    wh = Warehouse(spark, new_run_dir(spark, "daily-refresh")).initialize(
        table_path(data_dir, "raw_entities"), read_load_history(spark, data_dir)
    )
    return refresh_daily(wh, read_feed(spark, data_dir))


def _built_tables(spark: SparkSession, data_dir: str, upto: str = "reports") -> dict[str, DataFrame]:
    """The raw table plus every model of the layers up to ``upto``, written and read back."""
    raw = read_raw(spark, data_dir)
    tables = {"raw_entities": raw}
    if upto != "source":
        tables.update(B.build_and_read(Warehouse(spark, new_run_dir(spark, "checked-build")), raw, upto))
    return tables


def warehouse_quality_suite(spark, data_dir):
    """Build the warehouse, then run every declared check; one row per check."""
    return Q.warehouse_quality_suite(_built_tables(spark, data_dir))


def layer_quality_suite(spark, data_dir, layer: str = "marts"):
    """Build the layers up to one layer, then run that layer's declared checks (marts by default)."""
    return Q.layer_quality_suite(_built_tables(spark, data_dir, layer), layer)


# -- single checks -------------------------------------------------------------

def check_raw_source_keys(spark, data_dir):
    """Raw keys: ce_id present and unique, id_340b present."""
    return Q.check_raw_source_keys(read_raw(spark, data_dir))


def check_id_340b_format(spark, data_dir):
    """Entities whose registry id is not only upper-case letters and digits."""
    return Q.check_id_340b_format(dim_entities(spark, data_dir))


def check_entity_type_values(spark, data_dir):
    """Entities whose type is missing or outside the five accepted codes."""
    return Q.check_entity_type_values(dim_entities(spark, data_dir))


def check_start_date_floor(spark, data_dir):
    """Participating entities with no start date or one before 1992."""
    return Q.check_start_date_floor(dim_entities(spark, data_dir))


def check_termination_if_not_participating(spark, data_dir):
    """Non-participating entities without a termination date."""
    return Q.check_termination_if_not_participating(dim_entities(spark, data_dir))


def check_state_code_length(spark, data_dir):
    """Primary or billing states that are not two characters long."""
    return Q.check_state_code_length(dim_entities(spark, data_dir))


def check_billing_zip_format(spark, data_dir):
    """Billing ZIPs that are neither five digits nor ZIP+4."""
    return Q.check_billing_zip_format(dim_entities(spark, data_dir))


def check_contact_phone_format(spark, data_dir):
    """Contact versions whose phone holds characters other than digits and separators."""
    return Q.check_contact_phone_format(dim_contacts(spark, data_dir))


def check_contact_role_count(spark, data_dir):
    """Contacts with an impossible number of roles or entities."""
    return Q.check_contact_role_count(dim_contacts(spark, data_dir))


def check_contact_current_version(spark, data_dir):
    """Contacts without exactly one current version, or with repeated version numbers."""
    return Q.check_contact_current_version(dim_contacts(spark, data_dir))


def check_contact_unique_combination(spark, data_dir):
    """Staged contacts repeated for the same entity, role and name."""
    return Q.check_contact_unique_combination(stg_contacts(spark, data_dir))


def check_pharmacy_contract_unique(spark, data_dir):
    """Pharmacy contracts listed more than once for the same entity."""
    return Q.check_pharmacy_contract_unique(stg_pharmacies(spark, data_dir))


def check_location_state_code(spark, data_dir):
    """Locations whose state code is not a state, DC or an inhabited territory."""
    return Q.check_location_state_code(dim_location(spark, data_dir))


def check_location_region_values(spark, data_dir):
    """Locations with a region other than the four census regions."""
    return Q.check_location_region_values(dim_location(spark, data_dir))


def check_medicaid_entity_refs(spark, data_dir):
    """Staged Medicaid rows pointing to an entity that is not staged."""
    docs = _docs(spark, data_dir)
    return Q.check_medicaid_entity_refs(S.stg_medicaid(docs), S.stg_entities(docs))


def check_fact_entity_refs(spark, data_dir):
    """Fact rows whose entity key is missing from the entity dimension."""
    docs = _docs(spark, data_dir)
    facts = {
        "fact_pharmacy_relationships": M.fact_pharmacy_relationships(docs),
        "fact_provider_participation": M.fact_provider_participation(docs),
    }
    return Q.check_fact_entity_refs(facts, M.dim_entities(docs))


def check_provider_fact_unique(spark, data_dir):
    """Repeated (entity, month) pairs in the provider participation fact."""
    return Q.check_provider_fact_unique(fact_provider_participation(spark, data_dir))


def check_model_row_counts(spark, data_dir):
    """Row-count comparisons between models that must match, and non-empty dimensions."""
    wh = Warehouse(spark, new_run_dir(spark, "row-counts"))
    docs = wh.materialize(_docs(spark, data_dir), "staging", B.DOCUMENTS)
    models = {
        "dim_entities": M.dim_entities(docs),
        "stg_entities": S.stg_entities(docs),
        "fact_provider_participation": M.fact_provider_participation(docs),
        "fact_pharmacy_relationships": M.fact_pharmacy_relationships(docs),
        "entities_with_pharmacies": I.entities_with_pharmacies(docs),
        "dim_contacts": M.dim_contacts(docs),
    }
    return Q.check_model_row_counts(models)


def check_pharmacy_date_key_present(spark, data_dir):
    """Pharmacy fact rows with pharmacies but no snapshot month."""
    return Q.check_pharmacy_date_key_present(fact_pharmacy_relationships(spark, data_dir))


def check_npi_fanout_unique(spark, data_dir):
    """Repeated (entity, NPI, state) rows in the entity-by-NPI table."""
    return Q.check_npi_fanout_unique(entities_with_npi(spark, data_dir))


def check_organization_grain(spark, data_dir):
    """Repeated (name, type, state) rows in the organisation report."""
    return Q.check_organization_grain(organization_analysis(spark, data_dir))


def check_column_types(spark, data_dir):
    """Every declared model column with the type it has in the written tables."""
    tables = _built_tables(spark, data_dir)
    return Q.check_column_types({name: tables[name] for name in Q.MODEL_TYPES})


def check_staging_required_values(spark, data_dir):
    """Missing values in every required column of the staging and intermediate models."""
    tables = _built_tables(spark, data_dir, "intermediate")
    return Q.check_required_values({name: tables[name] for name in (*B.STAGING, *B.INTERMEDIATE)})


def check_mart_required_values(spark, data_dir):
    """Missing values in every required column of the marts and reports, the entity dimension apart."""
    tables = _built_tables(spark, data_dir)
    checked = [*Q.SUITES["marts"], *Q.SUITES["reports"]]
    return Q.check_required_values({name: tables[name] for name in checked if name != "dim_entities"})


def check_declared_unique_keys(spark, data_dir):
    """Repeated values of the hash keys and registry ids that the models declare unique."""
    docs = _docs(spark, data_dir)
    models = {name: B.STAGING[name](docs) for name in Q.UNIQUE_KEYS if name in B.STAGING}
    return Q.check_declared_unique_keys(models | {
        "fact_pharmacy_relationships": M.fact_pharmacy_relationships(docs), "dim_entities": M.dim_entities(docs),
    })


def check_dim_entities_not_null(spark, data_dir):
    """Missing values per required entity-dimension column, some required conditionally."""
    return Q.check_dim_entities_not_null(dim_entities(spark, data_dir))


def check_dimension_key_unique(spark, data_dir):
    """Dimension rows repeating the same key and validity start."""
    docs = _docs(spark, data_dir)
    return Q.check_dimension_key_unique(M.dim_entities(docs), M.dim_location(docs))


# -- feed ---------------------------------------------------------------------

def feed_content_hash(spark, data_dir):
    """A content hash per readable feed record, blind to key order and formatting."""
    return FD.feed_content_hash(read_feed(spark, data_dir))


def feed_dedup_first_seen(spark, data_dir):
    """The first record of each entity within each export file."""
    return FD.feed_dedup_first_seen(read_feed(spark, data_dir))


def feed_duplicate_key_report(spark, data_dir):
    """Entities occurring more than once in one file, and whether the copies agree."""
    return FD.feed_duplicate_key_report(read_feed(spark, data_dir))


def export_validation(spark, data_dir):
    """Per-file validation; unreadable and keyless records are written to a quarantine table."""
    feed = read_feed(spark, data_dir)
    wh = Warehouse(spark, new_run_dir(spark, "export-validation"))
    checked = written_once(FD.checked_feed(feed), "checked-feed")
    FD.quarantine_of(checked).write.mode("overwrite").parquet(f"{wh.root}/quarantine")
    return FD.validation_of(checked)


def load_history_latest(spark, data_dir):
    """Each load's final audit state, including loads that never finished."""
    return L.load_history_latest(read_load_history(spark, data_dir))


def feed_change_summary(spark, data_dir):
    """Per file in arrival order: new, changed, unchanged, blocked and absent entities."""
    return L.feed_change_summary(read_raw(spark, data_dir), read_feed(spark, data_dir))


def entity_version_history(spark, data_dir):
    """Type-2 history of each entity across the stored table and every loadable file."""
    return H.entity_version_history(read_raw(spark, data_dir), read_feed(spark, data_dir))


def entity_change_fields(spark, data_dir):
    """Per load and changed entity, the top-level document fields that differ from the stored version."""
    return H.entity_change_fields(read_raw(spark, data_dir), read_feed(spark, data_dir))


def pharmacy_contract_history(spark, data_dir):
    """The loads in which a pharmacy contract appears, disappears or changes its dates."""
    return H.pharmacy_contract_history(read_raw(spark, data_dir), read_feed(spark, data_dir))


def participation_trend(spark, data_dir):
    """Per load and entity type, how many entities participate, joined and left."""
    return H.participation_trend(read_raw(spark, data_dir), read_feed(spark, data_dir))


def first_export(feed: DataFrame) -> tuple[str, object]:
    """Name and arrival time of the first export in arrival order (one row read)."""
    row = feed.groupBy("file_name").agg(F.min("arrived_at").alias("t")).orderBy("t", "file_name").first()
    return row["file_name"], row["t"]


def export_file_load(spark, data_dir, file_name: str | None = None):
    """Load one export file (the first to arrive, unless named) into a fresh warehouse."""
    feed = read_feed(spark, data_dir)
    name, arrived = first_export(feed) if file_name is None else (
        file_name, feed.filter(F.col("file_name") == file_name).agg(F.min("arrived_at")).first()[0])
    wh = Warehouse(spark, new_run_dir(spark, "export-file-load")).initialize(
        table_path(data_dir, "raw_entities"), read_load_history(spark, data_dir)
    )
    L.apply_load(wh, feed.filter(F.col("file_name") == name).select("pos", "doc"), arrived, name)
    return wh.current_raw()


# -- landing folder -----------------------------------------------------------

def export_envelope_scan(spark, data_dir):
    """Records of every valid export file; rejected files are written with their reasons."""
    records, rejected = LD.export_envelope_scan(read_landing_files(spark, data_dir))
    rejected.write.mode("overwrite").parquet(f"{new_run_dir(spark, 'envelope-rejects')}/rejected")
    return records


def landing_file_probe(spark, data_dir):
    """Size and a quick shape check of the first kilobyte of every landing file."""
    return LD.probe_files(read_landing_files(spark, data_dir))


def landing_folder_load(spark, data_dir):
    """Load every landing file in modification order; bad files fail their load whole."""
    wh = Warehouse(spark, new_run_dir(spark, "landing-load")).initialize(
        table_path(data_dir, "raw_entities"), read_load_history(spark, data_dir)
    )
    load_landing_files(wh, read_landing_files(spark, data_dir))
    return wh.current_raw()


# -- profiling ----------------------------------------------------------------

def json_path_profile(spark, data_dir):
    """Every leaf path of the readable feed records with types, counts and samples."""
    return P.json_path_profile(read_feed(spark, data_dir))


def json_path_profile_capped(spark, data_dir, file_name: str | None = None, n: int = 100):
    """Path profile of the first n readable records of one export file."""
    feed = read_feed(spark, data_dir)
    name = file_name or first_export(feed)[0]
    return P.json_path_profile_capped(feed, name, n)


def json_path_groups(spark, data_dir):
    """The path profile grouped by top-level field, shallow paths only, short samples."""
    return P.json_path_groups(P.json_path_profile(read_feed(spark, data_dir)))
