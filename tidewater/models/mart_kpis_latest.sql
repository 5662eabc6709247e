-- with: subscription_dim_rows, subscriptions_daily_brute, acquisition_daily
WITH latest AS (SELECT * FROM subscriptions_daily_brute ORDER BY date DESC LIMIT 1),
active AS (SELECT count(*) AS n FROM subscription_dim_rows WHERE status = 'active'),
cac AS (SELECT CAST(sum(CAST(daily_marketing_spend_try AS DECIMAL(18,2))) AS DOUBLE) AS spend,
               sum(daily_new_subscribers) AS new_subs
        FROM acquisition_daily WHERE date >= DATE '2024-12-31' - INTERVAL 30 DAY)
SELECT latest.date AS reporting_date,
       CAST(active.n AS BIGINT) AS active_subscribers,
       CAST(active.n * 300 AS BIGINT) AS monthly_recurring_revenue_try,
       CASE WHEN latest.active_subscribers + latest.cancellations <> 0
            THEN latest.cancellations / (latest.active_subscribers + latest.cancellations) * 100.0 END
           AS daily_churn_rate_pct,
       CASE WHEN cac.new_subs <> 0 THEN cac.spend / cac.new_subs END AS average_30d_cac_try,
       CASE WHEN cac.new_subs <> 0 THEN cac.spend / cac.new_subs / 300.0 END AS cac_payback_months
FROM latest, active, cac
