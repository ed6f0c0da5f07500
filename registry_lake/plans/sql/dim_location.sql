-- needs: stg_addresses
-- Addresses merged on a normalised form; the commonest spelling of each part, ties to the lowest.
WITH d AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY address_id, ce_id, address_type
            ORDER BY loaded_at DESC, id_340b NULLS LAST, address_line1 NULLS LAST, address_line2 NULLS LAST,
                     city NULLS LAST, state NULLS LAST, zip NULLS LAST, organization NULLS LAST,
                     is_340b_street_address NULLS LAST, dbt_loaded_at NULLS LAST) AS rn
        FROM stg_addresses
    ) WHERE rn = 1
),
f AS (
    SELECT *,
        trim(regexp_replace(lower(address_line1), '[.,]', '')) AS k1,
        trim(lower(city)) AS k2,
        upper(state) AS k3,
        regexp_replace(zip, '[^0-9]', '') AS k4
    FROM d
    WHERE address_line1 IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND zip IS NOT NULL
),
g AS (
    SELECT k1, k2, k3, k4, state,
        count(DISTINCT address_id) AS source_address_count,
        min(loaded_at) AS first_seen_at,
        max(loaded_at) AS last_seen_at
    FROM f GROUP BY k1, k2, k3, k4, state
),
m1 AS (
    SELECT k1, k2, k3, k4, state, address_line1 AS v,
        row_number() OVER (PARTITION BY k1, k2, k3, k4, state ORDER BY count(*) DESC, address_line1) AS r
    FROM f WHERE address_line1 IS NOT NULL GROUP BY k1, k2, k3, k4, state, address_line1
),
m2 AS (
    SELECT k1, k2, k3, k4, state, address_line2 AS v,
        row_number() OVER (PARTITION BY k1, k2, k3, k4, state ORDER BY count(*) DESC, address_line2) AS r
    FROM f WHERE address_line2 IS NOT NULL GROUP BY k1, k2, k3, k4, state, address_line2
),
m3 AS (
    SELECT k1, k2, k3, k4, state, city AS v,
        row_number() OVER (PARTITION BY k1, k2, k3, k4, state ORDER BY count(*) DESC, city) AS r
    FROM f WHERE city IS NOT NULL GROUP BY k1, k2, k3, k4, state, city
)
SELECT
    md5(concat_ws('-', g.k1, g.k2, g.k3, g.k4)) AS location_key,
    m1.v AS address_line1, m2.v AS address_line2, m3.v AS city,
    g.state AS state_code,
    CASE WHEN length(regexp_replace(g.k4, '[^0-9]', '')) >= 5 THEN left(regexp_replace(g.k4, '[^0-9]', ''), 5) END AS zip5,
    CASE WHEN length(regexp_replace(g.k4, '[^0-9]', '')) > 5 THEN regexp_replace(g.k4, '[^0-9]', '') END AS zip9,
    CASE
        WHEN g.state IN ('CT','MA','ME','NH','NJ','NY','PA','RI','VT') THEN 'Northeast'
        WHEN g.state IN ('IA','IL','IN','KS','MI','MN','MO','ND','NE','OH','SD','WI') THEN 'Midwest'
        WHEN g.state IN ('AL','AR','DC','DE','FL','GA','KY','LA','MD','MS','NC','OK','SC','TN','TX','VA','WV') THEN 'South'
        WHEN g.state IN ('AK','AZ','CA','CO','HI','ID','MT','NM','NV','OR','UT','WA','WY') THEN 'West'
    END AS region,
    g.source_address_count, g.first_seen_at, g.last_seen_at,
    TIMESTAMP '2025-03-09 06:00:00' AS dbt_loaded_at,
    TIMESTAMP '2025-03-09 06:00:00' AS model_loaded_at,
    TIMESTAMP '2025-03-09 06:00:00' AS valid_from,
    CAST(NULL AS TIMESTAMP) AS valid_to,
    true AS is_current
FROM g
LEFT JOIN m1 ON m1.r = 1 AND m1.k1 = g.k1 AND m1.k2 = g.k2 AND m1.k3 = g.k3 AND m1.k4 = g.k4 AND m1.state = g.state
LEFT JOIN m2 ON m2.r = 1 AND m2.k1 = g.k1 AND m2.k2 = g.k2 AND m2.k3 = g.k3 AND m2.k4 = g.k4 AND m2.state = g.state
LEFT JOIN m3 ON m3.r = 1 AND m3.k1 = g.k1 AND m3.k2 = g.k2 AND m3.k3 = g.k3 AND m3.k4 = g.k4 AND m3.state = g.state
