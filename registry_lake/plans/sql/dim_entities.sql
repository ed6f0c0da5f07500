-- needs: stg_entities, stg_addresses, stg_contacts, entities_with_addresses, entities_with_contacts
-- Latest row per entity with its billing address and main contacts.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ce_id ORDER BY loaded_at DESC, source_edited_at DESC NULLS FIRST) AS rn
        FROM stg_entities
    ) WHERE rn = 1
)
SELECT
    md5(CAST(l.ce_id AS VARCHAR)) AS entity_key,
    l.ce_id, l.id_340b, l.entity_name, l.entity_type, l.sub_name, l.is_participating,
    l.participating_start_date, l.grant_number, l.primary_state, l.certified_date,
    l.termination_date, l.termination_reason,
    a.billing_address_line1, a.billing_city, a.billing_state, a.billing_zip,
    c.authorizing_official_name, c.authorizing_official_title, c.primary_contact_name, c.primary_contact_title,
    l.loaded_at, l.source_edited_at,
    TIMESTAMP '2025-03-09 06:00:00' AS valid_from,
    CAST(NULL AS TIMESTAMP) AS valid_to,
    true AS is_current
FROM latest l
LEFT JOIN entities_with_addresses a ON a.ce_id = l.ce_id
LEFT JOIN entities_with_contacts c ON c.ce_id = l.ce_id
