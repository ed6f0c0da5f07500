-- Every record that cannot load, once per (file, position), with the reason and the text unchanged.
WITH r AS (
    SELECT DISTINCT file_name, pos, export_date, doc FROM entity_feed
),
c AS (
    SELECT *,
        coalesce(json_valid(doc) AND json_type(TRY_CAST(doc AS JSON)) = 'OBJECT', false) AS obj,
        TRY_CAST(json_extract(TRY_CAST(doc AS JSON), '$.ceId') AS BIGINT) AS k
    FROM r
)
SELECT file_name, pos, export_date, CASE WHEN NOT obj THEN 'unparsable' ELSE 'missing_key' END AS reason, doc
FROM c
WHERE NOT obj OR k IS NULL
