-- needs: stg_entities, stg_medicaid, stg_npi
-- Monthly Medicaid and NPI reach per entity with coverage flags and participation dates.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ce_id ORDER BY loaded_at DESC, source_edited_at DESC NULLS FIRST) AS rn
        FROM stg_entities
    ) WHERE rn = 1
),
m AS (
    SELECT ce_id, count(DISTINCT medicaid_number) AS c, count(DISTINCT state) AS sc,
        string_agg(DISTINCT state, ', ' ORDER BY state) AS states, min(loaded_at) AS first_l, max(loaded_at) AS last_l
    FROM stg_medicaid GROUP BY ce_id
),
n AS (
    SELECT ce_id, count(DISTINCT npi_number) AS c, count(DISTINCT state) AS sc,
        string_agg(DISTINCT state, ', ' ORDER BY state) AS states, min(loaded_at) AS first_l, max(loaded_at) AS last_l
    FROM stg_npi GROUP BY ce_id
)
SELECT
    md5(CAST(e.ce_id AS VARCHAR)) AS entity_key,
    DATE '2025-03-01' AS date_key,
    e.ce_id, e.id_340b, e.primary_state,
    coalesce(m.c, 0) AS medicaid_id_count,
    coalesce(m.sc, 0) AS medicaid_state_count,
    m.states AS medicaid_states,
    coalesce(n.c, 0) AS npi_count,
    coalesce(n.sc, 0) AS npi_state_count,
    n.states AS npi_states,
    coalesce(m.c, 0) > 0 AND coalesce(n.c, 0) > 0 AS has_both_medicaid_and_npi,
    coalesce(list_contains(string_split(nullif(m.states, ''), ', '), e.primary_state), false) AS primary_state_has_medicaid,
    coalesce(list_contains(string_split(nullif(n.states, ''), ', '), e.primary_state), false) AS primary_state_has_npi,
    greatest(e.participating_start_date, m.first_l, n.first_l)
        AS first_participation_date,
    nullif(least(coalesce(e.termination_date, TIMESTAMP '9999-12-31 00:00:00'), m.last_l, n.last_l),
           TIMESTAMP '9999-12-31 00:00:00') AS last_participation_date,
    e.is_participating, e.participating_start_date, e.certified_date, e.termination_date,
    greatest(e.loaded_at, coalesce(m.last_l, TIMESTAMP '1900-01-01 00:00:00'),
             coalesce(n.last_l, TIMESTAMP '1900-01-01 00:00:00')) AS latest_source_load,
    e.source_edited_at,
    TIMESTAMP '2025-03-09 06:00:00' AS dbt_loaded_at,
    TIMESTAMP '2025-03-09 06:00:00' AS valid_from,
    CAST(NULL AS TIMESTAMP) AS valid_to,
    true AS is_current
FROM latest e
LEFT JOIN m ON m.ce_id = e.ce_id
LEFT JOIN n ON n.ce_id = e.ce_id
