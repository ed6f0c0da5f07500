-- needs: stg_contacts, dim_contacts
-- Contacts without exactly one current version or with repeated version numbers.
SELECT contact_key, count(*) FILTER (WHERE is_current) AS current_rows,
       count(*) - count(DISTINCT version_sequence) AS repeated_versions
FROM dim_contacts GROUP BY contact_key
HAVING count(*) FILTER (WHERE is_current) <> 1 OR count(*) - count(DISTINCT version_sequence) > 0
