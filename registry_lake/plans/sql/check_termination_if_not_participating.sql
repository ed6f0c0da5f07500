-- needs: stg_entities, stg_addresses, stg_contacts, entities_with_addresses, entities_with_contacts, dim_entities
-- Entities that no longer participate but have no termination date.
SELECT ce_id, id_340b FROM dim_entities WHERE is_participating = false AND termination_date IS NULL
