-- Latest export of every shop_orders record.
SELECT * FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY ingest_date DESC) = 1
