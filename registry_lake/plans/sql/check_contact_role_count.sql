-- needs: stg_contacts, dim_contacts
-- Current contact versions with an impossible role count, and any row with no entity.
SELECT contact_key, version_sequence, 'role_count' AS column_name, role_count AS value FROM dim_contacts
WHERE is_current AND (role_count < 1 OR role_count > 2)
UNION ALL
SELECT contact_key, version_sequence, 'entity_count', entity_count FROM dim_contacts WHERE entity_count < 1
