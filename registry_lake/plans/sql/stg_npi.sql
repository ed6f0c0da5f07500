-- Every NPI of every entity, array elements plus the root field.
WITH src AS (
    SELECT _loaded_at, ce_id, id_340b, data::JSON AS j FROM raw_entities
),
ids AS (
    SELECT src.*, e ->> '$.npiNumber' AS npi_number, e ->> '$.state' AS state
    FROM src, LATERAL (
        SELECT unnest(CASE WHEN json_type(j, '$.npiNumbers') = 'ARRAY'
                           THEN from_json(j -> '$.npiNumbers', '["JSON"]') ELSE []::JSON[] END) AS e
    )
    UNION ALL
    SELECT src.*, j ->> '$.npiNumber', j ->> '$.state' FROM src
)
SELECT
    md5(concat_ws('-', coalesce(CAST(ce_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                  coalesce(npi_number, '_dbt_utils_surrogate_key_null_'),
                  coalesce(state, '_dbt_utils_surrogate_key_null_'))) AS npi_id,
    ce_id, id_340b, npi_number, state,
    _loaded_at AS loaded_at,
    TIMESTAMP '2025-03-09 06:00:00' AS dbt_loaded_at
FROM ids
WHERE npi_number IS NOT NULL
