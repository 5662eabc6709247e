-- with: subscription_versions
-- Every customer's revenue at every month's end, compared with the month before.
WITH months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', (SELECT min(ingest_date) FROM subscriptions)),
                                       DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
),
known AS (
    SELECT month, v.* FROM months JOIN subscription_versions v ON ingest_date <= last_day(month)
    QUALIFY row_number() OVER (PARTITION BY month, _id ORDER BY ingest_date DESC) = 1
),
active AS (
    SELECT month, _user, COALESCE(try, 0) AS try
    FROM months CROSS JOIN (SELECT DISTINCT _user FROM subscriptions WHERE _user IS NOT NULL)
    LEFT JOIN (SELECT month, _user, count(*) * 300 AS try FROM known WHERE status = 'active' GROUP BY ALL) USING (month, _user)
),
moves AS (
    SELECT month, try, COALESCE(lag(try) OVER w, 0) AS before,
           COALESCE(max(try) OVER (PARTITION BY _user ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS most
    FROM active WINDOW w AS (PARTITION BY _user ORDER BY month)
)
SELECT m.month, CAST(COALESCE(sum(before), 0) AS BIGINT) AS opening_try,
       CAST(COALESCE(sum(try) FILTER (before = 0 AND most = 0), 0) AS BIGINT) AS new_try,
       CAST(COALESCE(sum(try) FILTER (before = 0 AND most > 0), 0) AS BIGINT) AS returning_try,
       CAST(COALESCE(sum(try - before) FILTER (before > 0 AND try > before), 0) AS BIGINT) AS expansion_try,
       CAST(COALESCE(sum(try - before) FILTER (try > 0 AND try < before), 0) AS BIGINT) AS contraction_try,
       CAST(COALESCE(sum(try - before) FILTER (before > 0 AND try = 0), 0) AS BIGINT) AS churned_try,
       CAST(COALESCE(sum(try), 0) AS BIGINT) AS closing_try
FROM months m LEFT JOIN moves USING (month) GROUP BY m.month
