-- with: fact_order_rows
SELECT order_id, customer_id, subscription_id, order_date, items_total, discount_total,
       shipping_fee, net_revenue, payment_status, ingest_date
FROM fact_order_rows
