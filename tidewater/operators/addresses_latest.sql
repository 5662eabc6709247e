-- Latest export of every addresses record.
SELECT * FROM addresses
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY ingest_date DESC) = 1
