-- needs: stg_entities, stg_addresses, stg_contacts, entities_with_addresses, entities_with_contacts, dim_entities
-- Primary or billing states that are not exactly two characters long.
SELECT ce_id, 'primary_state' AS column_name, primary_state AS value FROM dim_entities
WHERE primary_state IS NOT NULL AND length(primary_state) <> 2
UNION ALL
SELECT ce_id, 'billing_state', billing_state FROM dim_entities
WHERE billing_state IS NOT NULL AND length(billing_state) <> 2
