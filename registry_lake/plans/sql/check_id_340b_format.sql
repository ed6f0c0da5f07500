-- needs: stg_entities, stg_addresses, stg_contacts, entities_with_addresses, entities_with_contacts, dim_entities
-- Entities whose registry id is not made only of upper-case letters and digits.
SELECT ce_id, id_340b FROM dim_entities
WHERE id_340b IS NOT NULL AND NOT regexp_full_match(id_340b, '[A-Z0-9]+')
