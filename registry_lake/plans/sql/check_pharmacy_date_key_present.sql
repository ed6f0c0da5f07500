-- needs: stg_entities, stg_pharmacies, entities_with_pharmacies, fact_pharmacy_relationships
-- Pharmacy fact rows that have pharmacies but no snapshot month.
SELECT entity_key, total_pharmacies FROM fact_pharmacy_relationships
WHERE total_pharmacies > 0 AND date_key IS NULL
