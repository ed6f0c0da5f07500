-- Per export file: records, unreadable and keyless records, repeated keys and whether it can load.
WITH r AS (
    SELECT DISTINCT file_name, export_date, arrived_at, pos, doc FROM entity_feed
),
c AS (
    SELECT *,
        coalesce(json_valid(doc) AND json_type(TRY_CAST(doc AS JSON)) = 'OBJECT', false) AS obj,
        TRY_CAST(json_extract(TRY_CAST(doc AS JSON), '$.ceId') AS BIGINT) AS k
    FROM r
)
SELECT
    file_name, min(export_date) AS export_date, min(arrived_at) AS arrived_at,
    count(*) AS records,
    count(*) FILTER (WHERE NOT obj) AS unparsable,
    count(*) FILTER (WHERE obj AND k IS NULL) AS missing_key,
    count(*) FILTER (WHERE obj AND k IS NOT NULL) - count(DISTINCT CASE WHEN obj THEN k END) AS repeated_keys,
    count(*) FILTER (WHERE NOT obj) = 0 AND count(*) FILTER (WHERE obj AND k IS NULL) = 0 AS loadable
FROM c
GROUP BY file_name
