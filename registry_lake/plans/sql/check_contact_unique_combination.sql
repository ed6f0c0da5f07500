-- needs: stg_contacts
-- Staged contacts repeated for the same entity, role and name.
SELECT ce_id, contact_type, contact_name, count(*) AS occurrences
FROM stg_contacts GROUP BY ce_id, contact_type, contact_name HAVING count(*) > 1
