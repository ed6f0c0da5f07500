-- Billing and street address of every entity (even when missing) and each shipping element.
WITH src AS (
    SELECT _loaded_at, ce_id, id_340b, data::JSON AS j FROM raw_entities
),
parts AS (
    SELECT ce_id, id_340b, _loaded_at, 'billing' AS address_type, j -> '$.billingAddress' AS a FROM src
    UNION ALL
    SELECT ce_id, id_340b, _loaded_at, 'street', j -> '$.streetAddress' FROM src
    UNION ALL
    SELECT ce_id, id_340b, _loaded_at, 'shipping', e
    FROM src, LATERAL (
        SELECT unnest(CASE WHEN json_type(j, '$.shippingAddresses') = 'ARRAY'
                           THEN from_json(j -> '$.shippingAddresses', '["JSON"]') ELSE []::JSON[] END) AS e
    )
)
SELECT
    md5(concat_ws('-', coalesce(CAST(ce_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), address_type,
                  coalesce(a ->> '$.addressLine1', '_dbt_utils_surrogate_key_null_'))) AS address_id,
    ce_id,
    id_340b,
    address_type,
    a ->> '$.addressLine1' AS address_line1,
    a ->> '$.addressLine2' AS address_line2,
    a ->> '$.city' AS city,
    a ->> '$.state' AS state,
    a ->> '$.zip' AS zip,
    CASE WHEN address_type = 'billing' THEN a ->> '$.organization' END AS organization,
    CASE WHEN address_type = 'shipping' THEN CAST(a ->> '$.is340BStreetAddress' AS BOOLEAN) ELSE false END
        AS is_340b_street_address,
    _loaded_at AS loaded_at,
    TIMESTAMP '2025-03-09 06:00:00' AS dbt_loaded_at
FROM parts
