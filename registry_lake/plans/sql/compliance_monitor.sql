-- needs: stg_entities, stg_pharmacies
-- Certification and participation status of every entity, with conflicts and uncertified contracts.
WITH c AS (
    SELECT ce_id, pharmacy_id, contract_id,
        coalesce(bool_or(certified_decertified_date <= TIMESTAMP '2025-03-09 00:00:00'), false) AS certified
    FROM stg_pharmacies GROUP BY ALL
), n AS (
    SELECT ce_id, count(*) AS contracts, count(*) FILTER (WHERE NOT certified) AS uncertified FROM c GROUP BY ce_id
)
SELECT e.ce_id, e.id_340b, e.entity_name, e.is_participating, e.certified_date, e.termination_date,
    CAST(trunc(date_diff('microsecond', e.certified_date, TIMESTAMP '2025-03-09 00:00:00') / 86400000000.0) AS BIGINT),
    CASE WHEN e.is_participating THEN coalesce(e.termination_date <= TIMESTAMP '2025-03-09 00:00:00', false)
         WHEN NOT e.is_participating THEN coalesce(e.termination_date > TIMESTAMP '2025-03-09 00:00:00', true)
         ELSE false END,
    coalesce(n.contracts, 0), coalesce(n.uncertified, 0)
FROM stg_entities e LEFT JOIN n USING (ce_id)
