-- with: subscription_dim_rows
-- Daily subscription series by direct range join of every day with every interval.
WITH spine AS (
    SELECT CAST(unnest(generate_series((SELECT min(start_date) FROM subscription_dim_rows),
                                       DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS date
)
SELECT spine.date,
       CAST(count(DISTINCT s.subscription_id) AS BIGINT) AS active_subscribers,
       CAST(count(DISTINCT CASE WHEN s.start_date = spine.date THEN s.subscription_id END) AS BIGINT) AS new_subscribers,
       CAST(count(DISTINCT CASE WHEN s.end_date = spine.date THEN s.subscription_id END) AS BIGINT) AS cancellations
FROM spine
LEFT JOIN subscription_dim_rows s
  ON s.start_date <= spine.date AND (s.end_date IS NULL OR spine.date < s.end_date)
GROUP BY spine.date
