-- with: fact_order_latest
SELECT order_id, customer_id, payment_status, order_date, ingest_date AS last_ingest_date
FROM fact_order_latest
WHERE payment_status IN ('paid', 'DELIVERED')
  AND order_id NOT IN (SELECT _order FROM shipments WHERE _order IS NOT NULL)
