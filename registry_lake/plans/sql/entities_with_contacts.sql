-- needs: stg_entities, stg_contacts
-- Every entity with its authorizing official and primary contact pivoted.
WITH piv AS (
    SELECT
        ce_id,
        max(CASE WHEN contact_type = 'authorizing_official' THEN contact_name END) AS authorizing_official_name,
        max(CASE WHEN contact_type = 'authorizing_official' THEN phone_number END) AS authorizing_official_phone,
        max(CASE WHEN contact_type = 'authorizing_official' THEN contact_title END) AS authorizing_official_title,
        max(CASE WHEN contact_type = 'authorizing_official' THEN phone_extension END) AS authorizing_official_phone_ext,
        max(CASE WHEN contact_type = 'primary_contact' THEN contact_name END) AS primary_contact_name,
        max(CASE WHEN contact_type = 'primary_contact' THEN phone_number END) AS primary_contact_phone,
        max(CASE WHEN contact_type = 'primary_contact' THEN contact_title END) AS primary_contact_title,
        max(CASE WHEN contact_type = 'primary_contact' THEN phone_extension END) AS primary_contact_phone_ext
    FROM stg_contacts
    GROUP BY ce_id
)
SELECT
    e.ce_id, e.id_340b, e.entity_name, e.entity_type, e.sub_name, e.is_participating,
    e.participating_start_date, e.grant_number, e.medicaid_number, e.certified_date,
    e.termination_date, e.termination_reason, e.primary_state,
    p.authorizing_official_name, p.authorizing_official_phone, p.authorizing_official_title, p.authorizing_official_phone_ext, p.primary_contact_name, p.primary_contact_phone, p.primary_contact_title, p.primary_contact_phone_ext,
    e.loaded_at, e.source_edited_at
FROM stg_entities e
LEFT JOIN piv p ON p.ce_id = e.ce_id
