-- Latest export of every neighborhoods record.
SELECT * FROM neighborhoods
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY ingest_date DESC) = 1
