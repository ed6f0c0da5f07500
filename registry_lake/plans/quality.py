"""The warehouse's declared data-quality checks, as violation queries and as suites."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.columns import ENTITY_TYPES, US_STATE_CODES, CENSUS_REGIONS, ts_lit
from registry_lake.operators.checks import Check, in_set, matches, not_null, references, run_checks, unique
from registry_lake.operators.relational import repeated_groups

# Patterns the registry's identifiers must match as whole strings.
ID_340B_PATTERN = r"[A-Z0-9]+"
ZIP_PATTERN = r"[0-9]{5}(-[0-9]{4})?"
PHONE_PATTERN = r"[0-9\-()\s.]+"

PROGRAMME_START = "1992-01-01 00:00:00"

# Declared column types of every model, in output order.
MODEL_TYPES = {
    "stg_entities": "ce_id bigint, id_340b string, entity_name string, entity_type string, sub_name string, is_participating boolean, participating_start_date timestamp_ntz, grant_number string, medicaid_number string, certified_date timestamp_ntz, termination_date timestamp_ntz, termination_reason string, primary_state string, loaded_at timestamp_ntz, source_edited_at timestamp_ntz",
    "stg_addresses": "address_id string, ce_id bigint, id_340b string, address_type string, address_line1 string, address_line2 string, city string, state string, zip string, organization string, is_340b_street_address boolean, loaded_at timestamp_ntz, dbt_loaded_at timestamp_ntz",
    "stg_contacts": "contact_id string, ce_id bigint, id_340b string, contact_type string, contact_name string, contact_title string, phone_number string, phone_extension string, _loaded_at timestamp_ntz, dbt_loaded_at timestamp_ntz",
    "stg_medicaid": "medicaid_id string, ce_id bigint, id_340b string, medicaid_number string, state string, auth_official_name string, auth_official_phone string, auth_official_title string, primary_contact_name string, primary_contact_phone string, primary_contact_phone_ext string, primary_contact_title string, loaded_at timestamp_ntz, dbt_loaded_at timestamp_ntz",
    "stg_npi": "npi_id string, ce_id bigint, id_340b string, npi_number string, state string, loaded_at timestamp_ntz, dbt_loaded_at timestamp_ntz",
    "stg_pharmacies": "contract_pharmacy_id string, ce_id bigint, id_340b string, pharmacy_id string, contract_id string, pharmacy_name string, phone_number string, comments string, begin_date timestamp_ntz, certified_decertified_date timestamp_ntz, edit_date timestamp_ntz, address_line1 string, address_line2 string, city string, state string, zip string, _loaded_at timestamp_ntz, dbt_loaded_at timestamp_ntz",
    "entities_with_addresses": "ce_id bigint, id_340b string, entity_name string, entity_type string, sub_name string, is_participating boolean, participating_start_date timestamp_ntz, grant_number string, medicaid_number string, certified_date timestamp_ntz, termination_date timestamp_ntz, termination_reason string, primary_state string, billing_address_line1 string, billing_address_line2 string, billing_city string, billing_state string, billing_zip string, billing_organization string, shipping_address_line1 string, shipping_address_line2 string, shipping_city string, shipping_state string, shipping_zip string, shipping_is_340b_address boolean, street_address_line1 string, street_address_line2 string, street_city string, street_state string, street_zip string, loaded_at timestamp_ntz, source_edited_at timestamp_ntz",
    "entities_with_contacts": "ce_id bigint, id_340b string, entity_name string, entity_type string, sub_name string, is_participating boolean, participating_start_date timestamp_ntz, grant_number string, medicaid_number string, certified_date timestamp_ntz, termination_date timestamp_ntz, termination_reason string, primary_state string, authorizing_official_name string, authorizing_official_phone string, authorizing_official_title string, authorizing_official_phone_ext string, primary_contact_name string, primary_contact_phone string, primary_contact_title string, primary_contact_phone_ext string, loaded_at timestamp_ntz, source_edited_at timestamp_ntz",
    "entities_with_medicaid": "ce_id bigint, id_340b string, entity_name string, entity_type string, is_participating boolean, participating_start_date timestamp_ntz, total_medicaid_numbers bigint, unique_medicaid_states bigint, medicaid_states string, medicaid_contact_names string, medicaid_contact_titles string, loaded_at timestamp_ntz, source_edited_at timestamp_ntz, dbt_loaded_at timestamp_ntz",
    "entities_with_npi": "ce_id bigint, id_340b string, entity_name string, entity_type string, is_participating boolean, participating_start_date timestamp_ntz, grant_number string, npi_number string, npi_state string, loaded_at timestamp_ntz, source_edited_at timestamp_ntz",
    "entities_with_pharmacies": "ce_id bigint, id_340b string, entity_name string, entity_type string, is_participating boolean, participating_start_date timestamp_ntz, total_pharmacies bigint, recently_certified_pharmacies bigint, first_contract_date timestamp_ntz, most_recent_contract_date timestamp_ntz, unique_pharmacy_cities bigint, unique_pharmacy_states bigint, pharmacy_states string, snapshot_date date, loaded_at timestamp_ntz, source_edited_at timestamp_ntz, dbt_loaded_at timestamp_ntz",
    "dim_entities": "entity_key string, ce_id bigint, id_340b string, entity_name string, entity_type string, sub_name string, is_participating boolean, participating_start_date timestamp_ntz, grant_number string, primary_state string, certified_date timestamp_ntz, termination_date timestamp_ntz, termination_reason string, billing_address_line1 string, billing_city string, billing_state string, billing_zip string, authorizing_official_name string, authorizing_official_title string, primary_contact_name string, primary_contact_title string, loaded_at timestamp_ntz, source_edited_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
    "dim_contacts": "contact_key string, contact_name string, contact_title string, phone_number string, phone_extension string, version_sequence bigint, roles string, role_count bigint, entity_count bigint, entity_ids string, entity_340b_ids string, is_authorizing_official boolean, is_primary_contact boolean, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, _loaded_at timestamp_ntz, dbt_loaded_at timestamp_ntz, model_loaded_at timestamp_ntz",
    "dim_location": "location_key string, address_line1 string, address_line2 string, city string, state_code string, zip5 string, zip9 string, region string, source_address_count bigint, first_seen_at timestamp_ntz, last_seen_at timestamp_ntz, dbt_loaded_at timestamp_ntz, model_loaded_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
    "fact_pharmacy_relationships": "pharmacy_relationship_key string, entity_key string, date_key date, total_pharmacies bigint, recently_certified_pharmacies bigint, unique_pharmacy_cities bigint, unique_pharmacy_states bigint, pharmacy_states string, first_contract_date timestamp_ntz, most_recent_contract_date timestamp_ntz, active_pharmacy_count bigint, active_pharmacy_percentage decimal(10,2), valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
    "fact_provider_participation": "entity_key string, date_key date, ce_id bigint, id_340b string, primary_state string, medicaid_id_count bigint, medicaid_state_count bigint, medicaid_states string, npi_count bigint, npi_state_count bigint, npi_states string, has_both_medicaid_and_npi boolean, primary_state_has_medicaid boolean, primary_state_has_npi boolean, first_participation_date timestamp_ntz, last_participation_date timestamp_ntz, is_participating boolean, participating_start_date timestamp_ntz, certified_date timestamp_ntz, termination_date timestamp_ntz, latest_source_load timestamp_ntz, source_edited_at timestamp_ntz, dbt_loaded_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
    "participation_overview": "id_340b string, is_participating boolean, primary_state string, mission_alignment_category string, medicaid_id_count bigint, medicaid_state_count bigint, npi_count bigint, npi_state_count bigint, days_in_program bigint, first_participation_date timestamp_ntz, latest_source_load timestamp_ntz, total_entities_in_report bigint, high_potential_entities bigint, moderate_potential_entities bigint",
    "organization_analysis": "entity_name string, entity_type string, primary_state string, location_count bigint, id_340b_count int, id_340b_list array<string>, total_medicaid_ids bigint, medicaid_state_count bigint, medicaid_states array<string>, total_pharmacies bigint, pharmacy_state_count bigint, pharmacy_states array<string>, pharmacies_per_location decimal(22,2), medicaid_ids_per_location decimal(22,2)",
}


def declared_types(model: str) -> list[tuple[str, str]]:
    return _split_ddl(MODEL_TYPES[model])


def _split_ddl(ddl: str) -> list[tuple[str, str]]:
    out, depth, cur = [], 0, ""
    for ch in ddl:
        depth += ch in "(<"
        depth -= ch in ")>"
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    return [tuple(p.strip().split(" ", 1)) for p in out if p.strip()]


def check_column_types(models: Mapping[str, DataFrame]) -> DataFrame:
    """Every declared column with the type that the given table has; of stored tables only the schemas are read."""
    rows = []
    for model, df in models.items():
        actual = {f.name: f.dataType.simpleString() for f in df.schema}
        for col, typ in declared_types(model):
            got = actual.get(col)
            rows.append((model, col, typ, got, got == typ))
    spark = next(iter(models.values())).sparkSession
    return spark.createDataFrame(
        rows, "table_name string, column_name string, declared_type string, actual_type string, passed boolean"
    )


# -- single-purpose violation queries over models -----------------------------

def check_raw_source_keys(raw: DataFrame) -> DataFrame:
    """Raw keys: ``ce_id`` present and unique, ``id_340b`` present."""
    null_ce = raw.filter(F.col("ce_id").isNull()).agg(F.count(F.lit(1)).alias("n")).filter("n > 0").select(
        F.lit("not_null_ce_id").alias("check_name"), F.lit(None).cast("bigint").alias("ce_id"),
        F.col("n").alias("failing_rows"),
    )
    dup = repeated_groups(raw.filter(F.col("ce_id").isNotNull()), ["ce_id"]).select(
        F.lit("unique_ce_id").alias("check_name"), "ce_id", F.col("occurrences").alias("failing_rows"),
    )
    null_id = raw.filter(F.col("id_340b").isNull()).groupBy("ce_id").agg(F.count(F.lit(1)).alias("failing_rows")).select(
        F.lit("not_null_id_340b").alias("check_name"), "ce_id", "failing_rows",
    )
    return null_ce.unionByName(dup).unionByName(null_id)


def check_id_340b_format(dim_entities: DataFrame) -> DataFrame:
    return matches(dim_entities, "id_340b", ID_340B_PATTERN).select("ce_id", "id_340b")


def check_entity_type_values(dim_entities: DataFrame) -> DataFrame:
    return in_set(dim_entities, "entity_type", ENTITY_TYPES, allow_null=False).select("ce_id", "entity_type")


def check_start_date_floor(dim_entities: DataFrame) -> DataFrame:
    d = dim_entities.filter(F.col("is_participating"))
    start = F.col("participating_start_date")
    reason = F.when(start.isNull(), "missing").when(start < ts_lit(PROGRAMME_START), "before_1992")
    return d.select("ce_id", "participating_start_date", reason.alias("reason")).filter(F.col("reason").isNotNull())


def check_termination_if_not_participating(dim_entities: DataFrame) -> DataFrame:
    return not_null(dim_entities, "termination_date", where=~F.col("is_participating")).select("ce_id", "id_340b")


def check_state_code_length(dim_entities: DataFrame) -> DataFrame:
    parts = [
        dim_entities.filter(F.col(c).isNotNull() & (F.length(c) != 2)).select(
            "ce_id", F.lit(c).alias("column_name"), F.col(c).alias("value")
        )
        for c in ("primary_state", "billing_state")
    ]
    return parts[0].unionByName(parts[1])


def check_billing_zip_format(dim_entities: DataFrame) -> DataFrame:
    return matches(dim_entities, "billing_zip", ZIP_PATTERN).select("ce_id", "billing_zip")


def check_contact_phone_format(dim_contacts: DataFrame) -> DataFrame:
    return matches(dim_contacts, "phone_number", PHONE_PATTERN).select(
        "contact_key", "version_sequence", "phone_number"
    )


def check_contact_role_count(dim_contacts: DataFrame) -> DataFrame:
    roles = dim_contacts.filter(
        F.col("is_current") & ((F.col("role_count") < 1) | (F.col("role_count") > 2))
    ).select("contact_key", "version_sequence", F.lit("role_count").alias("column_name"),
             F.col("role_count").alias("value"))
    ents = dim_contacts.filter(F.col("entity_count") < 1).select(
        "contact_key", "version_sequence", F.lit("entity_count").alias("column_name"),
        F.col("entity_count").alias("value"),
    )
    return roles.unionByName(ents)


def check_contact_current_version(dim_contacts: DataFrame) -> DataFrame:
    g = dim_contacts.groupBy("contact_key").agg(
        F.count_if(F.col("is_current")).alias("current_rows"),
        (F.count(F.lit(1)) - F.count_distinct("version_sequence")).alias("repeated_versions"),
    )
    return g.filter((F.col("current_rows") != 1) | (F.col("repeated_versions") > 0))


def check_contact_unique_combination(stg_contacts: DataFrame) -> DataFrame:
    return repeated_groups(stg_contacts, ["ce_id", "contact_type", "contact_name"])


def check_pharmacy_contract_unique(stg_pharmacies: DataFrame) -> DataFrame:
    return repeated_groups(stg_pharmacies, ["ce_id", "pharmacy_id", "contract_id"])


def check_location_state_code(dim_location: DataFrame) -> DataFrame:
    return in_set(dim_location, "state_code", US_STATE_CODES, allow_null=False).select("location_key", "state_code")


def check_location_region_values(dim_location: DataFrame) -> DataFrame:
    return in_set(dim_location, "region", list(CENSUS_REGIONS)).select("location_key", "state_code", "region")


def check_medicaid_entity_refs(stg_medicaid: DataFrame, stg_entities: DataFrame) -> DataFrame:
    return references(stg_medicaid, "ce_id", stg_entities, "ce_id").select("medicaid_id", "ce_id")


def check_fact_entity_refs(facts: Mapping[str, DataFrame], dim_entities: DataFrame) -> DataFrame:
    parts = [
        references(f, "entity_key", dim_entities, "entity_key").select(
            F.lit(name).alias("fact_name"), "entity_key"
        )
        for name, f in facts.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_provider_fact_unique(fact: DataFrame) -> DataFrame:
    return repeated_groups(fact, ["entity_key", "date_key"], skip_all_null=True)


def check_model_row_counts(models: Mapping[str, DataFrame]) -> DataFrame:
    """Row-count comparisons between models that must match, and non-empty dimensions."""
    pairs = [
        ("dim_entities", "stg_entities"),
        ("fact_provider_participation", "stg_entities"),
        ("fact_pharmacy_relationships", "entities_with_pharmacies"),
        ("dim_entities", None),
        ("dim_contacts", None),
    ]
    names = sorted({n for p in pairs for n in p if n})
    counts = None
    for n in names:
        one = models[n].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    spark = counts.sparkSession
    spec = spark.createDataFrame(pairs, "left_table string, right_table string")
    left = counts.select(F.col("table").alias("left_table"), F.col("rows").alias("left_rows"))
    right = counts.select(F.col("table").alias("right_table"), F.col("rows").alias("right_rows"))
    out = spec.join(F.broadcast(left), "left_table", "left").join(F.broadcast(right), "right_table", "left")
    passed = F.when(F.col("right_table").isNull(), F.col("left_rows") >= 1).otherwise(
        F.col("left_rows") == F.col("right_rows")
    )
    return out.select("left_table", "right_table", "left_rows", "right_rows", passed.alias("passed"))


def check_pharmacy_date_key_present(fact: DataFrame) -> DataFrame:
    return fact.filter((F.col("total_pharmacies") > 0) & F.col("date_key").isNull()).select(
        "entity_key", "total_pharmacies"
    )


def check_npi_fanout_unique(entities_with_npi: DataFrame) -> DataFrame:
    return repeated_groups(entities_with_npi, ["ce_id", "npi_number", "npi_state"])


def check_organization_grain(report: DataFrame) -> DataFrame:
    return repeated_groups(report, ["entity_name", "entity_type", "primary_state"])


# Required columns of the entity dimension; a condition limits the rows checked.
DIM_ENTITY_REQUIRED = [
    ("entity_key", None), ("ce_id", None), ("id_340b", None), ("entity_name", None),
    ("entity_type", None), ("is_participating", None), ("primary_state", None),
    ("billing_address_line1", None), ("billing_city", None), ("billing_state", None),
    ("billing_zip", None), ("loaded_at", None), ("valid_from", None), ("is_current", None),
    ("participating_start_date", "is_participating"), ("certified_date", "is_participating"),
    ("authorizing_official_name", "is_participating"), ("primary_contact_name", "is_participating"),
    ("termination_date", "NOT is_participating"),
    ("termination_reason", "termination_date IS NOT NULL"),
    ("authorizing_official_title", "authorizing_official_name IS NOT NULL"),
    ("primary_contact_title", "primary_contact_name IS NOT NULL"),
]


# Columns that may be missing, by model; all other columns of these models are required.
OPTIONAL_COLUMNS = {
    "stg_addresses": "address_line2 organization is_340b_street_address",
    "stg_contacts": "phone_extension",
    "stg_medicaid": "primary_contact_phone_ext",
    "stg_npi": "",
    "stg_pharmacies": "comments address_line2",
    "dim_contacts": "valid_to phone_extension",
    "dim_location": "address_line2 zip9 region valid_to",
    "fact_pharmacy_relationships": "valid_to",
    "fact_provider_participation": "valid_to source_edited_at",
    "participation_overview": "",
    "organization_analysis": "",
}

# Models of which only these columns are required.
ONLY_REQUIRED = {
    "stg_entities": "ce_id id_340b entity_name entity_type is_participating loaded_at",
    "entities_with_addresses": "ce_id id_340b entity_name entity_type is_participating",
    "entities_with_contacts": "ce_id id_340b entity_name entity_type is_participating",
    "entities_with_npi": "ce_id id_340b entity_name entity_type is_participating",
    "entities_with_medicaid": "ce_id id_340b entity_name",
    "entities_with_pharmacies": "ce_id id_340b",
}

# Columns required only in rows that meet a condition: model -> condition -> columns.
REQUIRED_IF = {
    "dim_contacts": {"is_current": "contact_title"},
    "fact_pharmacy_relationships": {
        "total_pharmacies > 0": "date_key pharmacy_states first_contract_date most_recent_contract_date",
    },
    "fact_provider_participation": {
        "medicaid_state_count > 0": "medicaid_states",
        "npi_state_count > 0": "npi_states",
        "is_participating": "first_participation_date participating_start_date certified_date",
        "NOT is_participating": "last_participation_date termination_date",
    },
}

# Hash keys and registry ids that no two rows of a model may share.
UNIQUE_KEYS = {
    "stg_addresses": "address_id",
    "stg_contacts": "contact_id",
    "stg_medicaid": "medicaid_id",
    "stg_npi": "npi_id",
    "stg_pharmacies": "contract_pharmacy_id",
    "fact_pharmacy_relationships": "pharmacy_relationship_key",
    "dim_entities": "id_340b",
}


def required_columns(model: str) -> list[Check]:
    """A not-null check for every column that the model declares as required."""
    if model == "dim_entities":
        return [Check("not_null", c, where=w) for c, w in DIM_ENTITY_REQUIRED]
    if model in ONLY_REQUIRED:
        return [Check("not_null", c) for c in ONLY_REQUIRED[model].split()]
    conditions = {c: where for where, cols in REQUIRED_IF.get(model, {}).items() for c in cols.split()}
    optional = OPTIONAL_COLUMNS[model].split()
    return [Check("not_null", c, where=conditions.get(c)) for c, _ in declared_types(model) if c not in optional]


def check_required_values(models: Mapping[str, DataFrame]) -> DataFrame:
    """Missing values per required column of every given model; each model is aggregated once."""
    found = run_checks(models, {name: required_columns(name) for name in models})
    return found.select("table_name", "column_name", "failing_rows", "passed")


def check_declared_unique_keys(models: Mapping[str, DataFrame]) -> DataFrame:
    """Values that occur in more than one row of a column declared unique, with their number of rows."""
    parts = [
        unique(models[name], key).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("column_name"), F.col(key).alias("key_value"), "occurrences"
        )
        for name, key in UNIQUE_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def check_dim_entities_not_null(dim_entities: DataFrame) -> DataFrame:
    """Missing values per required column, counted in one pass over the dimension."""
    res = run_checks({"dim_entities": dim_entities}, {"dim_entities": required_columns("dim_entities")})
    return res.select(F.col("column_name"), "failing_rows", "passed")


def check_dimension_key_unique(dim_entities: DataFrame, dim_location: DataFrame) -> DataFrame:
    parts = []
    for name, df, key in (("dim_entities", dim_entities, "entity_key"), ("dim_location", dim_location, "location_key")):
        parts.append(repeated_groups(df, [key, "valid_from"], skip_all_null=True).select(
            F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "valid_from", "occurrences",
        ))
    return parts[0].unionByName(parts[1])


# -- declared suites per layer -------------------------------------------------

def _nn(*cols: str, where: str | None = None) -> list[Check]:
    return [Check("not_null", c, where=where) for c in cols]


def _types(model: str) -> list[Check]:
    return [Check("column_type", c, {"type": t}) for c, t in declared_types(model)]


SUITES: dict[str, dict[str, list[Check]]] = {
    "source": {
        "raw_entities": [*_nn("ce_id", "id_340b", "data", "_loaded_at"), Check("unique", "ce_id")],
    },
    "staging": {
        "stg_entities": [Check("unique", "ce_id"),
                         Check("accepted_values", "entity_type", {"values": ENTITY_TYPES})],
        "stg_addresses": [Check("accepted_values", "address_type", {"values": ["billing", "street", "shipping"]})],
        "stg_contacts": [Check("accepted_values", "contact_type", {"values": ["authorizing_official", "primary_contact"]}),
                         Check("unique_together", None, {"columns": ["ce_id", "contact_type", "contact_name"],
                                                         "name": "unique_ce_id_contact_type_contact_name"})],
        "stg_medicaid": [Check("references", "ce_id", {"parent": "stg_entities", "name": "relationships_ce_id"})],
        "stg_npi": [],
        "stg_pharmacies": [Check("unique_together", None, {"columns": ["ce_id", "pharmacy_id", "contract_id"],
                                                             "name": "unique_ce_id_pharmacy_id_contract_id"})],
    },
    "intermediate": {
        "entities_with_addresses": [Check("unique", "ce_id")],
        "entities_with_contacts": [Check("unique", "ce_id")],
        "entities_with_medicaid": [Check("unique", "ce_id")],
        "entities_with_npi": [Check("unique_together", None, {"columns": ["ce_id", "npi_number", "npi_state"],
                                                                "name": "unique_ce_id_npi_number_npi_state"})],
        "entities_with_pharmacies": [Check("unique", "ce_id"),
                                     Check("between", "total_pharmacies", {"lo": 0})],
    },
    "marts": {
        "dim_entities": [
            Check("unique", "entity_key"), Check("unique", "ce_id"),
            Check("regex", "id_340b", {"pattern": ID_340B_PATTERN}),
            Check("regex", "billing_zip", {"pattern": ZIP_PATTERN}),
            Check("accepted_values", "entity_type", {"values": ENTITY_TYPES, "allow_null": False}),
            Check("between", "participating_start_date", {"lo": PROGRAMME_START, "name": "start_date_floor"},
                  where="is_participating"),
            Check("length", "primary_state", {"lo": 2, "hi": 2}),
            Check("length", "billing_state", {"lo": 2, "hi": 2}),
            Check("row_count", None, {"lo": 1}),
            Check("equal_rowcount", None, {"other": "stg_entities", "name": "equal_rowcount_stg_entities"}),
        ],
        "dim_contacts": [
            Check("not_null", "valid_to"),
            Check("unique_together", None, {"columns": ["contact_key", "version_sequence"],
                                            "name": "unique_contact_key_version_sequence"}),
            Check("regex", "phone_number", {"pattern": PHONE_PATTERN}),
            Check("between", "role_count", {"lo": 1, "hi": 2}, where="is_current"),
            Check("between", "entity_count", {"lo": 1}),
            Check("row_count", None, {"lo": 1}),
        ],
        "dim_location": [
            Check("accepted_values", "state_code", {"values": US_STATE_CODES, "allow_null": False}),
            Check("accepted_values", "region", {"values": list(CENSUS_REGIONS)}),
            Check("unique_together", None, {"columns": ["location_key", "state_code"],
                                            "name": "unique_location_key_state_code"}),
        ],
        "fact_pharmacy_relationships": [
            Check("unique", "entity_key"),
            Check("references", "entity_key", {"parent": "dim_entities", "name": "relationships_entity_key"}),
            Check("between", "active_pharmacy_percentage", {"lo": 0, "hi": 100}),
            Check("equal_rowcount", None, {"other": "entities_with_pharmacies",
                                           "name": "equal_rowcount_entities_with_pharmacies"}),
        ],
        "fact_provider_participation": [
            Check("unique_together", None, {"columns": ["entity_key", "date_key"], "skip_all_null": True,
                                            "name": "unique_entity_key_date_key"}),
            Check("references", "entity_key", {"parent": "dim_entities", "name": "relationships_entity_key"}),
            Check("equal_rowcount", None, {"other": "stg_entities", "name": "equal_rowcount_stg_entities"}),
        ],
    },
    "reports": {
        "participation_overview": [
            Check("accepted_values", "mission_alignment_category",
                  {"values": ["High Potential", "Moderate Potential", "Limited Potential"]}),
        ],
        "organization_analysis": [
            Check("unique_together", None, {"columns": ["entity_name", "entity_type", "primary_state"],
                                            "name": "unique_entity_name_entity_type_primary_state"}),
            Check("between", "location_count", {"lo": 1}),
        ],
    },
}

# Every model also declares its required columns, its unique key and its column types.
for _layer in ("staging", "intermediate", "marts", "reports"):
    for _model, _checks in SUITES[_layer].items():
        _keys = [Check("unique", UNIQUE_KEYS[_model])] if _model in UNIQUE_KEYS else []
        SUITES[_layer][_model] = [*required_columns(_model), *_keys, *_checks, *_types(_model)]


def layer_quality_suite(tables: Mapping[str, DataFrame], layer: str) -> DataFrame:
    """Run one layer's declared checks; one row per check."""
    res = run_checks(tables, SUITES[layer])
    return res.select(F.lit(layer).alias("layer"), *res.columns)


def warehouse_quality_suite(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run every layer's declared checks; one row per check."""
    out = None
    for layer in SUITES:
        part = layer_quality_suite(tables, layer)
        out = part if out is None else out.unionByName(part)
    return out
