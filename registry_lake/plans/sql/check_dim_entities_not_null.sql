-- needs: stg_entities, stg_addresses, stg_contacts, entities_with_addresses, entities_with_contacts, dim_entities
-- Missing values per required entity-dimension column; some columns are required only under a condition.
SELECT column_name, failing_rows, failing_rows = 0 AS passed FROM (
SELECT 'entity_key' AS column_name, count(*) FILTER (WHERE entity_key IS NULL) AS failing_rows FROM dim_entities
UNION ALL
SELECT 'ce_id' AS column_name, count(*) FILTER (WHERE ce_id IS NULL) AS failing_rows FROM dim_entities
UNION ALL
SELECT 'id_340b' AS column_name, count(*) FILTER (WHERE id_340b IS NULL) AS failing_rows FROM dim_entities
UNION ALL
SELECT 'entity_name' AS column_name, count(*) FILTER (WHERE entity_name IS NULL) AS failing_rows FROM dim_entities
UNION ALL
SELECT 'entity_type' AS column_name, count(*) FILTER (WHERE entity_type IS NULL) AS failing_rows FROM dim_entities
UNION ALL
SELECT 'is_participating' AS column_name, count(*) FILTER (WHERE is_participating IS NULL) AS failing_rows FROM dim_entities
UNION ALL
SELECT 'primary_state' AS column_name, count(*) FILTER (WHERE primary_state IS NULL) AS failing_rows FROM dim_entities
UNION ALL
SELECT 'billing_address_line1' AS column_name, count(*) FILTER (WHERE billing_address_line1 IS NULL) AS failing_rows FROM dim_entities
UNION ALL
SELECT 'billing_city' AS column_name, count(*) FILTER (WHERE billing_city IS NULL) AS failing_rows FROM dim_entities
UNION ALL
SELECT 'billing_state' AS column_name, count(*) FILTER (WHERE billing_state IS NULL) AS failing_rows FROM dim_entities
UNION ALL
SELECT 'billing_zip' AS column_name, count(*) FILTER (WHERE billing_zip IS NULL) AS failing_rows FROM dim_entities
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL) AS failing_rows FROM dim_entities
UNION ALL
SELECT 'valid_from' AS column_name, count(*) FILTER (WHERE valid_from IS NULL) AS failing_rows FROM dim_entities
UNION ALL
SELECT 'is_current' AS column_name, count(*) FILTER (WHERE is_current IS NULL) AS failing_rows FROM dim_entities
UNION ALL
SELECT 'participating_start_date' AS column_name, count(*) FILTER (WHERE coalesce(is_participating, false) AND participating_start_date IS NULL) AS failing_rows FROM dim_entities
UNION ALL
SELECT 'certified_date' AS column_name, count(*) FILTER (WHERE coalesce(is_participating, false) AND certified_date IS NULL) AS failing_rows FROM dim_entities
UNION ALL
SELECT 'authorizing_official_name' AS column_name, count(*) FILTER (WHERE coalesce(is_participating, false) AND authorizing_official_name IS NULL) AS failing_rows FROM dim_entities
UNION ALL
SELECT 'primary_contact_name' AS column_name, count(*) FILTER (WHERE coalesce(is_participating, false) AND primary_contact_name IS NULL) AS failing_rows FROM dim_entities
UNION ALL
SELECT 'termination_date' AS column_name, count(*) FILTER (WHERE coalesce(NOT is_participating, false) AND termination_date IS NULL) AS failing_rows FROM dim_entities
UNION ALL
SELECT 'termination_reason' AS column_name, count(*) FILTER (WHERE coalesce(termination_date IS NOT NULL, false) AND termination_reason IS NULL) AS failing_rows FROM dim_entities
UNION ALL
SELECT 'authorizing_official_title' AS column_name, count(*) FILTER (WHERE coalesce(authorizing_official_name IS NOT NULL, false) AND authorizing_official_title IS NULL) AS failing_rows FROM dim_entities
UNION ALL
SELECT 'primary_contact_title' AS column_name, count(*) FILTER (WHERE coalesce(primary_contact_name IS NOT NULL, false) AND primary_contact_title IS NULL) AS failing_rows FROM dim_entities
)
