-- Authorizing official and primary contact of every entity; nameless contacts dropped.
WITH src AS (
    SELECT _loaded_at, ce_id, id_340b, data::JSON AS j FROM raw_entities
),
parts AS (
    SELECT ce_id, id_340b, _loaded_at, 'authorizing_official' AS contact_type,
           j ->> '$.authorizingOfficial.name' AS contact_name,
           j ->> '$.authorizingOfficial.title' AS contact_title,
           j ->> '$.authorizingOfficial.phoneNumber' AS phone_number,
           CAST(NULL AS VARCHAR) AS phone_extension
    FROM src
    UNION ALL
    SELECT ce_id, id_340b, _loaded_at, 'primary_contact',
           j ->> '$.primaryContact.name', j ->> '$.primaryContact.title',
           j ->> '$.primaryContact.phoneNumber', j ->> '$.primaryContact.phoneNumberExtension'
    FROM src
)
SELECT
    md5(concat_ws('-', coalesce(CAST(ce_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), contact_type,
                  coalesce(contact_name, '_dbt_utils_surrogate_key_null_'))) AS contact_id,
    ce_id, id_340b, contact_type, contact_name, contact_title, phone_number, phone_extension,
    _loaded_at,
    TIMESTAMP '2025-03-09 06:00:00' AS dbt_loaded_at
FROM parts
WHERE contact_name IS NOT NULL
