-- needs: stg_entities, stg_npi, entities_with_npi
-- Repeated (entity, NPI, state) rows in the entity-by-NPI table.
SELECT ce_id, npi_number, npi_state, count(*) AS occurrences
FROM entities_with_npi GROUP BY ce_id, npi_number, npi_state HAVING count(*) > 1
