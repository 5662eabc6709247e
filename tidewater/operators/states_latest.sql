-- Latest export of every states record.
SELECT * FROM states
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY ingest_date DESC) = 1
