-- needs: stg_entities, stg_pharmacies, entities_with_pharmacies
-- Monthly pharmacy metrics per participating entity, with the active contract share.
WITH act AS (
    SELECT ce_id,
        count(DISTINCT CASE WHEN certified_decertified_date IS NOT NULL
                             AND certified_decertified_date <= TIMESTAMP '2025-03-09 00:00:00' THEN pharmacy_id END) AS active
    FROM stg_pharmacies GROUP BY ce_id
),
b AS (
    SELECT w.*, coalesce(w.total_pharmacies, 0) AS total0, coalesce(a.active, 0) AS active0
    FROM entities_with_pharmacies w LEFT JOIN act a ON a.ce_id = w.ce_id
)
SELECT
    md5(concat_ws('-', CAST(ce_id AS VARCHAR), coalesce(CAST(snapshot_date AS VARCHAR), '_dbt_utils_surrogate_key_null_')))
        AS pharmacy_relationship_key,
    md5(CAST(ce_id AS VARCHAR)) AS entity_key,
    snapshot_date AS date_key,
    total0 AS total_pharmacies,
    coalesce(recently_certified_pharmacies, 0) AS recently_certified_pharmacies,
    coalesce(unique_pharmacy_cities, 0) AS unique_pharmacy_cities,
    coalesce(unique_pharmacy_states, 0) AS unique_pharmacy_states,
    pharmacy_states, first_contract_date, most_recent_contract_date,
    active0 AS active_pharmacy_count,
    CAST(CASE WHEN total0 = 0 THEN 0
              ELSE CAST((20000 * active0 + total0) // (2 * total0) AS DECIMAL(18, 0)) * 0.01 END AS DECIMAL(10, 2))
        AS active_pharmacy_percentage,
    TIMESTAMP '2025-03-09 06:00:00' AS valid_from,
    CAST(NULL AS TIMESTAMP) AS valid_to,
    true AS is_current
FROM b
