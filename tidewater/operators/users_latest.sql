-- Latest export of every users record.
SELECT * FROM users
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY ingest_date DESC) = 1
