-- with: fact_order_rows
-- The order fact of each order's latest export.
SELECT * FROM fact_order_rows
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_date DESC) = 1
