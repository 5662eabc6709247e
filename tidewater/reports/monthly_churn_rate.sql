-- with: subscription_dim_rows
WITH months AS (
    SELECT CAST(unnest(generate_series(
        CAST(date_trunc('month', (SELECT min(start_date) FROM subscription_dim_rows)) AS DATE),
        DATE '2024-12-31', INTERVAL 1 MONTH)) AS DATE) AS month
),
active AS (
    SELECT m.month, count(s.subscription_id) AS n
    FROM months m LEFT JOIN subscription_dim_rows s
      ON s.start_date <= m.month AND (s.end_date IS NULL OR m.month < s.end_date)
    GROUP BY m.month
),
cancels AS (
    SELECT CAST(date_trunc('month', end_date) AS DATE) AS month, count(*) AS n
    FROM subscription_dim_rows WHERE start_date IS NOT NULL AND end_date > start_date GROUP BY 1
)
SELECT a.month, CAST(a.n AS BIGINT) AS active_at_start, CAST(COALESCE(c.n, 0) AS BIGINT) AS cancellations,
       CASE WHEN a.n > 0 THEN COALESCE(c.n, 0) / a.n END AS churn_rate
FROM active a LEFT JOIN cancels c USING (month)
