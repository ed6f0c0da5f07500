-- needs: stg_pharmacies
-- Pharmacy contracts listed more than once for the same entity.
SELECT ce_id, pharmacy_id, contract_id, count(*) AS occurrences
FROM stg_pharmacies GROUP BY ce_id, pharmacy_id, contract_id HAVING count(*) > 1
