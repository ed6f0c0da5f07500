-- needs: stg_entities, stg_addresses, stg_contacts, entities_with_addresses, entities_with_contacts, dim_entities, stg_pharmacies, entities_with_pharmacies, fact_pharmacy_relationships, stg_medicaid, stg_npi, fact_provider_participation
-- Fact rows whose entity key has no row in the entity dimension.
SELECT 'fact_pharmacy_relationships' AS fact_name, f.entity_key FROM fact_pharmacy_relationships f
WHERE f.entity_key IS NOT NULL AND f.entity_key NOT IN (SELECT entity_key FROM dim_entities WHERE entity_key IS NOT NULL)
UNION ALL
SELECT 'fact_provider_participation', f.entity_key FROM fact_provider_participation f
WHERE f.entity_key IS NOT NULL AND f.entity_key NOT IN (SELECT entity_key FROM dim_entities WHERE entity_key IS NOT NULL)
