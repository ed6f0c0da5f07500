-- needs: stg_contacts, dim_contacts
-- Contact versions whose phone holds characters other than digits, dashes, brackets, dots and white space.
SELECT contact_key, version_sequence, phone_number FROM dim_contacts
WHERE phone_number IS NOT NULL AND NOT regexp_full_match(phone_number, '[0-9\-(). \t\n\r\f\x0B]+')
