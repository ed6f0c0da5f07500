-- needs: stg_entities, stg_medicaid
-- Participating entities with counts and sorted lists of their Medicaid numbers and contacts.
WITH roll AS (
    SELECT
        ce_id,
        count(DISTINCT medicaid_number) AS total_medicaid_numbers,
        count(DISTINCT state) AS unique_medicaid_states,
        nullif(string_agg(DISTINCT state, ', ' ORDER BY state), '') AS medicaid_states,
        nullif(string_agg(DISTINCT primary_contact_name, '; ' ORDER BY primary_contact_name), '') AS medicaid_contact_names,
        nullif(string_agg(DISTINCT primary_contact_title, '; ' ORDER BY primary_contact_title), '') AS medicaid_contact_titles
    FROM stg_medicaid
    GROUP BY ce_id
)
SELECT
    e.ce_id, e.id_340b, e.entity_name, e.entity_type, e.is_participating, e.participating_start_date,
    r.total_medicaid_numbers, r.unique_medicaid_states, r.medicaid_states,
    r.medicaid_contact_names, r.medicaid_contact_titles,
    e.loaded_at, e.source_edited_at,
    TIMESTAMP '2025-03-09 06:00:00' AS dbt_loaded_at
FROM stg_entities e
LEFT JOIN roll r ON r.ce_id = e.ce_id
WHERE e.is_participating
