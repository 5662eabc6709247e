-- with: fact_order_latest
SELECT customer_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE payment_status IN ('paid', 'DELIVERED')) AS BIGINT) AS paid_orders,
       COALESCE(CAST(sum(CAST(net_revenue AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS net_revenue_try,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fact_order_latest
WHERE customer_id IS NOT NULL
GROUP BY customer_id
