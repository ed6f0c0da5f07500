-- needs: stg_entities, stg_medicaid, stg_pharmacies, organization_analysis
-- Repeated (name, type, primary state) rows in the organisation report.
SELECT entity_name, entity_type, primary_state, count(*) AS occurrences
FROM organization_analysis GROUP BY entity_name, entity_type, primary_state HAVING count(*) > 1
