-- with: subscriptions_daily_brute, subscription_dim_rows
SELECT b.date, b.active_subscribers, b.new_subscribers,
       CAST(COALESCE(e.ended, 0) AS BIGINT) AS cancellations
FROM subscriptions_daily_brute b
LEFT JOIN (SELECT end_date, count(*) AS ended FROM subscription_dim_rows
           WHERE start_date IS NOT NULL AND end_date > start_date GROUP BY end_date) e
  ON e.end_date = b.date
