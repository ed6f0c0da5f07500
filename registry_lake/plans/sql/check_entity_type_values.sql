-- needs: stg_entities, stg_addresses, stg_contacts, entities_with_addresses, entities_with_contacts, dim_entities
-- Entities whose type is missing or not one of the five accepted codes.
SELECT ce_id, entity_type FROM dim_entities
WHERE entity_type IS NULL OR entity_type NOT IN ('BL', 'CAH', 'CHC', 'RWC', 'DSH')
