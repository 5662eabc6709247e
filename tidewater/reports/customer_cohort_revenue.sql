-- with: fact_order_latest, customer_dim_current
WITH cust AS (
    SELECT customer_id, CAST(date_trunc('month', created_at_date) AS DATE) AS cohort_month
    FROM customer_dim_current WHERE created_at_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cust GROUP BY cohort_month),
grid AS (
    SELECT cohort_month, cohort_size,
           unnest(range(0, CAST(date_diff('month', cohort_month, DATE '2024-12-31') AS BIGINT) + 1)) AS k
    FROM sizes WHERE cohort_month <= DATE '2024-12-31'
),
rev AS (
    SELECT c.cohort_month,
           greatest(0, date_diff('month', c.cohort_month, CAST(date_trunc('month', f.order_date) AS DATE))) AS k,
           sum(CAST(f.net_revenue AS DECIMAL(18,2))) AS net
    FROM fact_order_latest f JOIN cust c ON c.customer_id = f.customer_id
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT g.cohort_month, CAST(g.k AS INTEGER) AS month_offset, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(COALESCE(r.net, 0) AS DOUBLE) AS revenue_try,
       CAST(sum(COALESCE(r.net, 0)) OVER w AS DOUBLE) AS cumulative_revenue_try,
       CAST(sum(COALESCE(r.net, 0)) OVER w AS DOUBLE) / g.cohort_size AS revenue_per_customer_try
FROM grid g LEFT JOIN rev r ON r.cohort_month = g.cohort_month AND r.k = g.k
WINDOW w AS (PARTITION BY g.cohort_month ORDER BY g.k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
