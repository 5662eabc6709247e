SELECT _id AS neighborhood_id, name AS neighborhood_name, _city AS city_id, _country AS country_id, postalCode AS postal_code, ingest_date
FROM neighborhoods
