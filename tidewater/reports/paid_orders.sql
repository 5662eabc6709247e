-- with: fact_order_latest
-- Latest order states that were paid for, with a customer and an order date.
SELECT * FROM fact_order_latest
WHERE payment_status IN ('paid', 'DELIVERED') AND customer_id IS NOT NULL AND order_date IS NOT NULL
