-- needs: stg_entities, stg_medicaid
-- Staged Medicaid rows pointing to an entity missing from the staged entities.
SELECT m.medicaid_id, m.ce_id FROM stg_medicaid m
WHERE m.ce_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_entities e WHERE e.ce_id = m.ce_id)
