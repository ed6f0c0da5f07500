-- needs: stg_entities, stg_addresses, stg_contacts, entities_with_addresses, entities_with_contacts, dim_entities, dim_location
-- Dimension rows that repeat the same key and validity start.
SELECT 'dim_entities' AS table_name, entity_key AS key_value, valid_from, count(*) AS occurrences
FROM dim_entities WHERE entity_key IS NOT NULL OR valid_from IS NOT NULL
GROUP BY entity_key, valid_from HAVING count(*) > 1
UNION ALL
SELECT 'dim_location', location_key, valid_from, count(*)
FROM dim_location WHERE location_key IS NOT NULL OR valid_from IS NOT NULL
GROUP BY location_key, valid_from HAVING count(*) > 1
