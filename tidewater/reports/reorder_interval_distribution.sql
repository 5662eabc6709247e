-- with: paid_orders
SELECT CAST(gap AS INTEGER) AS gap_days, CAST(count(*) AS BIGINT) AS gaps
FROM (SELECT order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
      FROM paid_orders)
WHERE gap IS NOT NULL
GROUP BY gap
