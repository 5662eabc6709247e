-- with: subscription_versions
WITH months AS (
    -- The version in force at each month's start is looked up month by month.
    SELECT CAST(unnest(generate_series(date_trunc('month', min(ingest_date)), DATE '2024-12-01',
                                       INTERVAL 1 MONTH)) AS DATE) AS month
    FROM subscriptions
), in_force AS (
    SELECT m.month, v._id, v.status, v.start_date
    FROM months m JOIN subscription_versions v ON v.ingest_date < m.month
    QUALIFY row_number() OVER (PARTITION BY m.month, v._id ORDER BY v.ingest_date DESC) = 1
), active AS (
    SELECT month, _id FROM in_force WHERE status = 'active' AND start_date <= month
), skips AS (
    SELECT DISTINCT CAST(date_trunc('month', ingest_date) AS DATE) AS month, _id
    FROM subscription_versions WHERE status = 'skipped'
)
SELECT m.month, count(a._id) AS active_at_start, count(s._id) AS skipped,
       CASE WHEN count(a._id) > 0 THEN count(s._id) / count(a._id) END AS skip_rate
FROM months m LEFT JOIN active a ON a.month = m.month LEFT JOIN skips s ON s.month = a.month AND s._id = a._id
GROUP BY m.month
