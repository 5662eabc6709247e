-- with: fact_order_latest
WITH totals AS (
    SELECT customer_id,
           COALESCE(CAST(sum(CAST(net_revenue AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS net_revenue_try,
           CAST(count(*) AS BIGINT) AS orders
    FROM fact_order_latest WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY net_revenue_try DESC, customer_id) AS INTEGER) AS rank,
       customer_id, net_revenue_try, orders
FROM totals
ORDER BY rank
LIMIT 20
