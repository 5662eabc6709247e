SELECT _id AS state_id, name AS state_name, _country AS country_id, ingest_date
FROM states
