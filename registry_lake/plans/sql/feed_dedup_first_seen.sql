-- The record with the lowest position per (file, entity) among keyed JSON objects.
WITH r AS (
    SELECT DISTINCT file_name, pos, doc FROM entity_feed
),
c AS (
    SELECT *, TRY_CAST(json_extract(TRY_CAST(doc AS JSON), '$.ceId') AS BIGINT) AS k
    FROM r
    WHERE coalesce(json_valid(doc) AND json_type(TRY_CAST(doc AS JSON)) = 'OBJECT', false)
)
SELECT file_name, k AS ce_id, pos, doc FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, k ORDER BY pos) AS rn FROM c WHERE k IS NOT NULL
) WHERE rn = 1
