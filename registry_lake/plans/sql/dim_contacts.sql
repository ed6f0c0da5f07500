-- needs: stg_contacts
-- People matched on normalised name and phone, with numbered versions and role figures.
WITH c AS (
    SELECT *,
        md5(concat_ws('-',
            coalesce(trim(regexp_replace(lower(contact_name), '[.,]', '')), '_dbt_utils_surrogate_key_null_'),
            coalesce(regexp_replace(phone_number, '[^0-9]', ''), '_dbt_utils_surrogate_key_null_'))) AS contact_key
    FROM stg_contacts
),
v AS (
    SELECT DISTINCT contact_key, contact_name, contact_title, phone_number, phone_extension, _loaded_at, dbt_loaded_at
    FROM c
),
vn AS (
    SELECT *,
        row_number() OVER w AS version_sequence,
        lead(_loaded_at) OVER w AS next_loaded_at
    FROM v
    WINDOW w AS (PARTITION BY contact_key ORDER BY _loaded_at, contact_name NULLS LAST, contact_title NULLS LAST,
                 phone_number NULLS LAST, phone_extension NULLS LAST)
),
p AS (
    SELECT
        contact_key,
        string_agg(DISTINCT contact_type, ', ' ORDER BY contact_type) AS roles,
        count(DISTINCT contact_type) AS role_count,
        count(DISTINCT ce_id) AS entity_count,
        array_to_string(list_sort(list_distinct(list(ce_id))), ', ') AS entity_ids,
        array_to_string(list_sort(list_distinct(list(id_340b))), ', ') AS entity_340b_ids,
        bool_or(contact_type = 'authorizing_official') AS is_authorizing_official,
        bool_or(contact_type = 'primary_contact') AS is_primary_contact
    FROM c
    GROUP BY contact_key
)
SELECT
    vn.contact_key, vn.contact_name, vn.contact_title, vn.phone_number, vn.phone_extension,
    vn.version_sequence, p.roles, p.role_count, p.entity_count, p.entity_ids, p.entity_340b_ids,
    p.is_authorizing_official, p.is_primary_contact,
    vn._loaded_at AS valid_from,
    coalesce(vn.next_loaded_at, TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
    vn.next_loaded_at IS NULL AS is_current,
    vn._loaded_at, vn.dbt_loaded_at,
    TIMESTAMP '2025-03-09 06:00:00' AS model_loaded_at
FROM vn
JOIN p ON p.contact_key = vn.contact_key
