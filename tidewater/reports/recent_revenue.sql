-- with: fact_order_rows
SELECT order_date AS date,
       COALESCE(CAST(sum(CAST(net_revenue AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS daily_net_revenue_try,
       CAST(count(*) FILTER (WHERE payment_status = 'DELIVERED') AS BIGINT) AS delivered_orders_count
FROM fact_order_rows
WHERE order_date IS NOT NULL AND order_date >= DATE '2024-12-31' - INTERVAL 5 DAY
GROUP BY order_date
ORDER BY date DESC
