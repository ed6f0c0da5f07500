-- Every contract pharmacy of every entity with its dates and address.
WITH src AS (
    SELECT _loaded_at, ce_id, id_340b, data::JSON AS j FROM raw_entities
),
els AS (
    SELECT src.*, e
    FROM src, LATERAL (
        SELECT unnest(CASE WHEN json_type(j, '$.contractPharmacies') = 'ARRAY'
                           THEN from_json(j -> '$.contractPharmacies', '["JSON"]') ELSE []::JSON[] END) AS e
    )
)
SELECT
    md5(concat_ws('-', coalesce(CAST(ce_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                  coalesce(e ->> '$.pharmacyId', '_dbt_utils_surrogate_key_null_'),
                  coalesce(e ->> '$.contractId', '_dbt_utils_surrogate_key_null_'))) AS contract_pharmacy_id,
    ce_id, id_340b,
    e ->> '$.pharmacyId' AS pharmacy_id,
    e ->> '$.contractId' AS contract_id,
    e ->> '$.name' AS pharmacy_name,
    e ->> '$.phoneNumber' AS phone_number,
    e ->> '$.comments' AS comments,
    CAST(e ->> '$.beginDate' AS TIMESTAMP) AS begin_date,
    CAST(e ->> '$.certifiedDecertifiedDate' AS TIMESTAMP) AS certified_decertified_date,
    CAST(e ->> '$.editDate' AS TIMESTAMP) AS edit_date,
    e ->> '$.address.addressLine1' AS address_line1,
    e ->> '$.address.addressLine2' AS address_line2,
    e ->> '$.address.city' AS city,
    e ->> '$.address.state' AS state,
    e ->> '$.address.zip' AS zip,
    _loaded_at,
    TIMESTAMP '2025-03-09 06:00:00' AS dbt_loaded_at
FROM els
WHERE e ->> '$.pharmacyId' IS NOT NULL
