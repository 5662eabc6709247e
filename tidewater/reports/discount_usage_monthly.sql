-- with: fact_order_latest
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE discount_total > 0) AS BIGINT) AS discounted_orders,
       COALESCE(CAST(sum(CAST(discount_total AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS discount_total_try,
       count(*) FILTER (WHERE discount_total > 0) / count(*) AS discounted_share
FROM fact_order_latest
WHERE payment_status IN ('paid', 'DELIVERED') AND order_date IS NOT NULL
GROUP BY 1
