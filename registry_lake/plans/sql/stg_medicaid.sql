-- Every Medicaid number of every entity, array elements plus the root field, with contacts.
WITH src AS (
    SELECT _loaded_at, ce_id, id_340b, data::JSON AS j FROM raw_entities
),
ids AS (
    SELECT src.*, e ->> '$.medicaidNumber' AS medicaid_number, e ->> '$.state' AS state
    FROM src, LATERAL (
        SELECT unnest(CASE WHEN json_type(j, '$.medicaidNumbers') = 'ARRAY'
                           THEN from_json(j -> '$.medicaidNumbers', '["JSON"]') ELSE []::JSON[] END) AS e
    )
    UNION ALL
    SELECT src.*, j ->> '$.medicaidNumber', j ->> '$.state' FROM src
)
SELECT
    md5(concat_ws('-', coalesce(CAST(ce_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                  coalesce(medicaid_number, '_dbt_utils_surrogate_key_null_'),
                  coalesce(state, '_dbt_utils_surrogate_key_null_'))) AS medicaid_id,
    ce_id, id_340b, medicaid_number, state,
    j ->> '$.authorizingOfficial.name' AS auth_official_name,
    j ->> '$.authorizingOfficial.phoneNumber' AS auth_official_phone,
    j ->> '$.authorizingOfficial.title' AS auth_official_title,
    j ->> '$.primaryContact.name' AS primary_contact_name,
    j ->> '$.primaryContact.phoneNumber' AS primary_contact_phone,
    j ->> '$.primaryContact.phoneNumberExtension' AS primary_contact_phone_ext,
    j ->> '$.primaryContact.title' AS primary_contact_title,
    _loaded_at AS loaded_at,
    TIMESTAMP '2025-03-09 06:00:00' AS dbt_loaded_at
FROM ids
WHERE medicaid_number IS NOT NULL
