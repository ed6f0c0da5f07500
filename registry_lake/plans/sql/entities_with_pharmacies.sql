-- needs: stg_entities, stg_pharmacies
-- Participating entities with the size, recency and reach of their pharmacy network.
WITH roll AS (
    SELECT
        ce_id,
        count(DISTINCT pharmacy_id) AS total_pharmacies,
        count(DISTINCT CASE WHEN certified_decertified_date > TIMESTAMP '2024-12-09 00:00:00' THEN pharmacy_id END)
            AS recently_certified_pharmacies,
        min(begin_date) AS first_contract_date,
        max(begin_date) AS most_recent_contract_date,
        count(DISTINCT city) AS unique_pharmacy_cities,
        count(DISTINCT state) AS unique_pharmacy_states,
        nullif(string_agg(DISTINCT state, ', ' ORDER BY state), '') AS pharmacy_states,
        DATE '2025-03-01' AS snapshot_date
    FROM stg_pharmacies
    GROUP BY ce_id
)
SELECT
    e.ce_id, e.id_340b, e.entity_name, e.entity_type, e.is_participating, e.participating_start_date,
    r.total_pharmacies, r.recently_certified_pharmacies, r.first_contract_date, r.most_recent_contract_date,
    r.unique_pharmacy_cities, r.unique_pharmacy_states, r.pharmacy_states, r.snapshot_date,
    e.loaded_at, e.source_edited_at,
    TIMESTAMP '2025-03-09 06:00:00' AS dbt_loaded_at
FROM stg_entities e
LEFT JOIN roll r ON r.ce_id = e.ce_id
WHERE e.is_participating
