-- needs: stg_entities, stg_medicaid, stg_pharmacies
-- Footprint of each participating organisation name, repeated per (name, type, primary state).
WITH p AS (
    SELECT * FROM stg_entities WHERE is_participating AND entity_name IS NOT NULL
),
sites AS (
    SELECT entity_name, count(DISTINCT ce_id) AS location_count,
        list(DISTINCT id_340b ORDER BY id_340b NULLS LAST) AS id_340b_list
    FROM p GROUP BY entity_name
),
med AS (
    SELECT p.entity_name, count(DISTINCT m.medicaid_number) AS total_medicaid_ids,
        count(DISTINCT m.state) AS medicaid_state_count,
        list(DISTINCT m.state ORDER BY m.state NULLS LAST) AS medicaid_states
    FROM p LEFT JOIN stg_medicaid m ON m.ce_id = p.ce_id GROUP BY p.entity_name
),
pha AS (
    SELECT p.entity_name, count(DISTINCT s.pharmacy_id) AS total_pharmacies,
        count(DISTINCT s.state) AS pharmacy_state_count,
        list(DISTINCT s.state ORDER BY s.state NULLS LAST) AS pharmacy_states
    FROM p LEFT JOIN stg_pharmacies s ON s.ce_id = p.ce_id GROUP BY p.entity_name
),
grain AS (
    SELECT DISTINCT entity_name, entity_type, primary_state FROM p
)
SELECT
    g.entity_name, g.entity_type, g.primary_state, s.location_count,
    len(s.id_340b_list) AS id_340b_count, s.id_340b_list,
    m.total_medicaid_ids, m.medicaid_state_count, m.medicaid_states,
    h.total_pharmacies, h.pharmacy_state_count, h.pharmacy_states,
    CAST(CAST((200 * h.total_pharmacies + s.location_count) // (2 * s.location_count) AS DECIMAL(20, 0)) * 0.01
         AS DECIMAL(22, 2)) AS pharmacies_per_location,
    CAST(CAST((200 * m.total_medicaid_ids + s.location_count) // (2 * s.location_count) AS DECIMAL(20, 0)) * 0.01
         AS DECIMAL(22, 2)) AS medicaid_ids_per_location
FROM grain g
JOIN sites s ON s.entity_name = g.entity_name
JOIN med m ON m.entity_name = g.entity_name
JOIN pha h ON h.entity_name = g.entity_name
WHERE m.total_medicaid_ids > 0
ORDER BY m.medicaid_state_count DESC, h.pharmacy_state_count DESC, s.location_count DESC
