-- Raw keys: ce_id present and unique, id_340b present; one row per violation.
SELECT 'not_null_ce_id' AS check_name, CAST(NULL AS BIGINT) AS ce_id, count(*) AS failing_rows
FROM raw_entities WHERE ce_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'unique_ce_id', ce_id, count(*) FROM raw_entities WHERE ce_id IS NOT NULL GROUP BY ce_id HAVING count(*) > 1
UNION ALL
SELECT 'not_null_id_340b', ce_id, count(*) FROM raw_entities WHERE id_340b IS NULL GROUP BY ce_id
