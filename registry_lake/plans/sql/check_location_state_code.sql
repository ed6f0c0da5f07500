-- needs: stg_addresses, dim_location
-- Locations whose state code is missing or not a state, DC or an inhabited territory.
SELECT location_key, state_code FROM dim_location
WHERE state_code IS NULL OR state_code NOT IN (
    'AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD',
    'MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC',
    'SD','TN','TX','UT','VT','VA','WA','WV','WI','WY','DC','PR','VI','GU','AS','MP')
