-- Latest export of every countries record.
SELECT * FROM countries
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY ingest_date DESC) = 1
