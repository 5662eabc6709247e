-- Latest export of every cities record.
SELECT * FROM cities
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY ingest_date DESC) = 1
