-- with: fact_order_latest, customer_dim_current
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, c.city_name,
       CAST(count(*) AS BIGINT) AS orders,
       COALESCE(CAST(sum(CAST(f.net_revenue AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS net_revenue_try
FROM fact_order_latest f
LEFT JOIN customer_dim_current c ON c.customer_id = f.customer_id
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2
