-- needs: stg_entities, stg_medicaid, stg_npi, fact_provider_participation
-- Potential tier, days in the programme and report-wide tier totals of participating entities.
WITH r AS (
    SELECT
        id_340b, is_participating, primary_state,
        CASE
            WHEN has_both_medicaid_and_npi AND medicaid_state_count > 0 THEN 'High Potential'
            WHEN has_both_medicaid_and_npi OR medicaid_state_count > 0 THEN 'Moderate Potential'
            ELSE 'Limited Potential'
        END AS mission_alignment_category,
        medicaid_id_count, medicaid_state_count, npi_count, npi_state_count,
        CAST(trunc(date_diff('microsecond', participating_start_date,
                             coalesce(termination_date, TIMESTAMP '2025-03-09 00:00:00')) / 86400000000.0) AS BIGINT)
            AS days_in_program,
        first_participation_date, latest_source_load
    FROM fact_provider_participation
    WHERE is_participating
)
SELECT *,
    count(*) OVER () AS total_entities_in_report,
    count(*) FILTER (WHERE mission_alignment_category = 'High Potential') OVER () AS high_potential_entities,
    count(*) FILTER (WHERE mission_alignment_category = 'Moderate Potential') OVER () AS moderate_potential_entities
FROM r
ORDER BY mission_alignment_category, days_in_program DESC NULLS FIRST
