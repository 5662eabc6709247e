-- with: subscription_versions, spend_cells
-- Each day on its own: the newest version and figure known by then, then the KPI formulas.
WITH days AS (
    SELECT CAST(unnest(generate_series((SELECT min(ingest_date) FROM subscriptions), DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS d
),
known AS (
    SELECT d, v.*, CASE WHEN status = 'inactive' THEN ingest_date END AS end_date
    FROM days JOIN subscription_versions v ON v.ingest_date <= d
    QUALIFY row_number() OVER (PARTITION BY d, _id ORDER BY ingest_date DESC) = 1
),
subs AS (
    SELECT d, count(*) FILTER (status = 'active') AS active, min(start_date) AS first_start,
           count(*) FILTER (start_date <= d AND (end_date IS NULL OR d < end_date)) AS covering,
           count(*) FILTER (end_date = d AND start_date < end_date) AS cancelled
    FROM known GROUP BY d
),
spent AS (
    SELECT d, spend_date, sum(amount) AS amount FROM (
        SELECT d, channel, spend_date, arg_max(CAST(spend_amount AS DECIMAL(18,2)), load_date) AS amount
        FROM days JOIN spend_cells ON load_date <= d AND spend_date >= d - INTERVAL 30 DAY
        GROUP BY d, channel, spend_date)
    GROUP BY d, spend_date
),
signed AS (
    SELECT d, start_date, count(*) AS n FROM known
    WHERE start_date <= d AND (end_date IS NULL OR start_date < end_date) GROUP BY d, start_date
),
cost AS (
    SELECT spent.d, CASE WHEN sum(n) > 0 THEN CAST(sum(amount) AS DOUBLE) / sum(n) END AS cac
    FROM spent LEFT JOIN signed ON signed.d = spent.d AND signed.start_date = spent.spend_date GROUP BY spent.d
)
SELECT subs.d AS reporting_date, active AS active_subscribers, active * 300 AS monthly_recurring_revenue_try,
       CASE WHEN covering + cancelled > 0 THEN cancelled / (covering + cancelled) * 100.0 END AS daily_churn_rate_pct,
       cac AS average_30d_cac_try, cac / 300.0 AS cac_payback_months
FROM subs LEFT JOIN cost ON cost.d = subs.d
WHERE first_start <= subs.d
