-- with: subscription_dim_rows
WITH subs AS (
    SELECT *, CAST(date_trunc('month', start_date) AS DATE) AS cohort_month
    FROM subscription_dim_rows WHERE start_date IS NOT NULL AND start_date <= DATE '2024-12-31'
),
grid AS (
    SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size,
           unnest(range(0, CAST(date_diff('month', cohort_month, DATE '2024-12-31') AS BIGINT) + 1)) AS k
    FROM subs GROUP BY cohort_month
),
checkpoints AS (
    SELECT *, least(CAST(last_day(cohort_month + to_months(CAST(k AS INTEGER))) AS DATE), DATE '2024-12-31') AS cp
    FROM grid
)
SELECT c.cohort_month, CAST(c.k AS INTEGER) AS month_offset, c.cohort_size,
       CAST(count(s.subscription_id) AS BIGINT) AS retained,
       count(s.subscription_id) / c.cohort_size AS retention_rate
FROM checkpoints c
LEFT JOIN subs s ON s.cohort_month = c.cohort_month AND s.start_date <= c.cp
                AND (s.end_date IS NULL OR c.cp < s.end_date)
GROUP BY c.cohort_month, c.k, c.cohort_size
