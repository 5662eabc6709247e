-- with: subscriptions_daily_brute
SELECT date, active_subscribers, new_subscribers, cancellations FROM subscriptions_daily_brute
