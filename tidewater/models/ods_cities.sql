SELECT _id AS city_id, name AS city_name, _state AS state_id, _country AS country_id, ingest_date
FROM cities
