-- with: paid_orders
WITH per_customer AS (
    SELECT customer_id,
           CAST(DATE '2024-12-31' - max(order_date) AS INTEGER) AS recency_days,
           CAST(count(*) AS BIGINT) AS frequency,
           COALESCE(CAST(sum(CASE WHEN items_total IS NOT NULL AND discount_total IS NOT NULL
                                  THEN CAST(items_total - discount_total + shipping_fee AS DECIMAL(18,2)) END)
                         AS DOUBLE), 0.0) AS monetary
    FROM paid_orders GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
FROM per_customer
