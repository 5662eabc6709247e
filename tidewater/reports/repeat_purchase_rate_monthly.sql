-- with: paid_orders
WITH firsts AS (SELECT customer_id, min(order_date) AS first_date FROM paid_orders GROUP BY customer_id),
months AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM paid_orders)
SELECT m.month, CAST(count(*) AS BIGINT) AS active_customers,
       CAST(count(*) FILTER (WHERE f.first_date < m.month) AS BIGINT) AS repeat_customers,
       count(*) FILTER (WHERE f.first_date < m.month) / count(*) AS repeat_rate
FROM months m JOIN firsts f USING (customer_id)
GROUP BY m.month
