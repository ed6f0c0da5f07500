-- needs: stg_entities, stg_addresses, stg_pharmacies, stg_medicaid
-- Per state: participating entities located there, pharmacies, and entities without local service.
WITH codes AS (
    SELECT unnest(string_split('CT MA ME NH NJ NY PA RI VT', ' ')) AS state_code, 'Northeast' AS region
    UNION ALL SELECT unnest(string_split('IA IL IN KS MI MN MO ND NE OH SD WI', ' ')), 'Midwest'
    UNION ALL SELECT unnest(string_split('AL AR DC DE FL GA KY LA MD MS NC OK SC TN TX VA WV', ' ')), 'South'
    UNION ALL SELECT unnest(string_split('AK AZ CA CO HI ID MT NM NV OR UT WA WY', ' ')), 'West'
    UNION ALL SELECT unnest(string_split('PR VI GU AS MP', ' ')), NULL
), p AS (
    SELECT ce_id FROM stg_entities WHERE is_participating
), home AS (
    SELECT a.ce_id, upper(a.state) AS state_code FROM stg_addresses a JOIN p USING (ce_id) WHERE a.address_type = 'street'
), ph AS (
    SELECT DISTINCT x.ce_id, upper(x.state) AS state_code, x.pharmacy_id FROM stg_pharmacies x JOIN p USING (ce_id)
), md AS (
    SELECT DISTINCT ce_id, upper(state) AS state_code FROM stg_medicaid
)
SELECT c.state_code, c.region,
    (SELECT count(*) FROM home h WHERE h.state_code = c.state_code),
    (SELECT count(DISTINCT pharmacy_id) FROM ph WHERE ph.state_code = c.state_code),
    (SELECT count(*) FROM home h ANTI JOIN ph ON ph.ce_id = h.ce_id AND ph.state_code = h.state_code WHERE h.state_code = c.state_code),
    (SELECT count(*) FROM home h ANTI JOIN md ON md.ce_id = h.ce_id AND md.state_code = h.state_code WHERE h.state_code = c.state_code)
FROM codes c
