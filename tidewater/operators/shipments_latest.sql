-- Latest export of every shipments record.
SELECT * FROM shipments
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY ingest_date DESC) = 1
