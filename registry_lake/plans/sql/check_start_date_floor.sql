-- needs: stg_entities, stg_addresses, stg_contacts, entities_with_addresses, entities_with_contacts, dim_entities
-- Participating entities with no programme start date or one before 1992.
SELECT ce_id, participating_start_date,
    CASE WHEN participating_start_date IS NULL THEN 'missing' ELSE 'before_1992' END AS reason
FROM dim_entities
WHERE is_participating
  AND (participating_start_date IS NULL OR participating_start_date < TIMESTAMP '1992-01-01 00:00:00')
