-- needs: stg_entities, stg_npi
-- Participating entities fanned out by NPI, matched on ce_id and id_340b.
SELECT
    e.ce_id, e.id_340b, e.entity_name, e.entity_type, e.is_participating, e.participating_start_date,
    e.grant_number, n.npi_number, n.state AS npi_state, e.loaded_at, e.source_edited_at
FROM stg_entities e
LEFT JOIN stg_npi n ON n.ce_id = e.ce_id AND n.id_340b = e.id_340b
WHERE e.is_participating
