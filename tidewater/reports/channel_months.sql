-- with: clicks_latest, subscription_channels, spend_cells
-- Clicks, credited subscriptions and spend of each month and channel.
WITH cells AS (SELECT DISTINCT trim(channel, ' ') AS name, channel, spend_date, spend_amount, load_date FROM spend_cells),
spend AS (
    SELECT name, spend_date, spend_amount FROM cells
    QUALIFY load_date = max(load_date) OVER (PARTITION BY name, spend_date)
),
parts AS (
    SELECT date_trunc('month', day) AS month, channel, 1 AS clicks, 0 AS subs, NULL AS spent FROM clicks_latest
    UNION ALL SELECT month, channel, 0, 1, NULL FROM subscription_channels
    UNION ALL SELECT date_trunc('month', spend_date), name, 0, 0, spend_amount FROM spend
)
SELECT CAST(month AS DATE) AS month, channel, sum(clicks) AS clicks, sum(subs) AS new_subscriptions,
       CAST(sum(CAST(spent AS DECIMAL(18,2))) AS DOUBLE) AS spend_try, spend_try / nullif(sum(subs), 0) AS cac_try
FROM parts GROUP BY ALL
