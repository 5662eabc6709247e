-- Latest export of every subscriptions record.
SELECT * FROM subscriptions
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY ingest_date DESC) = 1
