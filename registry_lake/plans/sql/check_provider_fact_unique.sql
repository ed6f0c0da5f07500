-- needs: stg_entities, stg_medicaid, stg_npi, fact_provider_participation
-- Repeated (entity, month) pairs in the provider participation fact.
SELECT entity_key, date_key, count(*) AS occurrences
FROM fact_provider_participation
WHERE entity_key IS NOT NULL OR date_key IS NOT NULL
GROUP BY entity_key, date_key HAVING count(*) > 1
