SELECT _id AS country_id, name AS country_name, ingest_date
FROM countries
