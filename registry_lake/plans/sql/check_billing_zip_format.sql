-- needs: stg_entities, stg_addresses, stg_contacts, entities_with_addresses, entities_with_contacts, dim_entities
-- Billing ZIPs that are neither five digits nor ZIP+4 with a dash.
SELECT ce_id, billing_zip FROM dim_entities
WHERE billing_zip IS NOT NULL AND NOT regexp_full_match(billing_zip, '[0-9]{5}(-[0-9]{4})?')
