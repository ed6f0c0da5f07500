-- needs: stg_entities, stg_addresses
-- Every entity with the largest value of each address field per address type.
WITH piv AS (
    SELECT
        ce_id,
        max(CASE WHEN address_type = 'billing' THEN address_line1 END) AS billing_address_line1,
        max(CASE WHEN address_type = 'billing' THEN address_line2 END) AS billing_address_line2,
        max(CASE WHEN address_type = 'billing' THEN city END) AS billing_city,
        max(CASE WHEN address_type = 'billing' THEN state END) AS billing_state,
        max(CASE WHEN address_type = 'billing' THEN zip END) AS billing_zip,
        max(CASE WHEN address_type = 'billing' THEN organization END) AS billing_organization,
        max(CASE WHEN address_type = 'shipping' THEN address_line1 END) AS shipping_address_line1,
        max(CASE WHEN address_type = 'shipping' THEN address_line2 END) AS shipping_address_line2,
        max(CASE WHEN address_type = 'shipping' THEN city END) AS shipping_city,
        max(CASE WHEN address_type = 'shipping' THEN state END) AS shipping_state,
        max(CASE WHEN address_type = 'shipping' THEN zip END) AS shipping_zip,
        bool_or(CASE WHEN address_type = 'shipping' THEN is_340b_street_address END) AS shipping_is_340b_address,
        max(CASE WHEN address_type = 'street' THEN address_line1 END) AS street_address_line1,
        max(CASE WHEN address_type = 'street' THEN address_line2 END) AS street_address_line2,
        max(CASE WHEN address_type = 'street' THEN city END) AS street_city,
        max(CASE WHEN address_type = 'street' THEN state END) AS street_state,
        max(CASE WHEN address_type = 'street' THEN zip END) AS street_zip
    FROM stg_addresses
    GROUP BY ce_id
)
SELECT
    e.ce_id, e.id_340b, e.entity_name, e.entity_type, e.sub_name, e.is_participating,
    e.participating_start_date, e.grant_number, e.medicaid_number, e.certified_date,
    e.termination_date, e.termination_reason, e.primary_state,
    p.billing_address_line1, p.billing_address_line2, p.billing_city, p.billing_state, p.billing_zip, p.billing_organization, p.shipping_address_line1, p.shipping_address_line2, p.shipping_city, p.shipping_state, p.shipping_zip, p.shipping_is_340b_address, p.street_address_line1, p.street_address_line2, p.street_city, p.street_state, p.street_zip,
    e.loaded_at, e.source_edited_at
FROM stg_entities e
LEFT JOIN piv p ON p.ce_id = e.ce_id
