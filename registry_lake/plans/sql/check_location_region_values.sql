-- needs: stg_addresses, dim_location
-- Locations whose region is set but is not one of the four census regions.
SELECT location_key, state_code, region FROM dim_location
WHERE region IS NOT NULL AND region NOT IN ('Northeast', 'Midwest', 'South', 'West')
