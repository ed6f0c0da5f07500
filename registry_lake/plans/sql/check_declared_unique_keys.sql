-- needs: stg_entities, stg_addresses, stg_contacts, stg_medicaid, stg_npi, stg_pharmacies, entities_with_addresses, entities_with_contacts, dim_entities, entities_with_pharmacies, fact_pharmacy_relationships
-- Values found in more than one row of a column that is declared unique.
WITH k AS (
    SELECT 'stg_addresses' AS table_name, 'address_id' AS column_name, address_id AS key_value FROM stg_addresses
    UNION ALL SELECT 'stg_contacts', 'contact_id', contact_id FROM stg_contacts
    UNION ALL SELECT 'stg_medicaid', 'medicaid_id', medicaid_id FROM stg_medicaid
    UNION ALL SELECT 'stg_npi', 'npi_id', npi_id FROM stg_npi
    UNION ALL SELECT 'stg_pharmacies', 'contract_pharmacy_id', contract_pharmacy_id FROM stg_pharmacies
    UNION ALL SELECT 'fact_pharmacy_relationships', 'pharmacy_relationship_key', pharmacy_relationship_key FROM fact_pharmacy_relationships
    UNION ALL SELECT 'dim_entities', 'id_340b', id_340b FROM dim_entities
)
SELECT table_name, column_name, key_value, count(*) AS occurrences
FROM k WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
