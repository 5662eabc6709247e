-- with: spend_cells, subscription_dim_rows
WITH spend AS (
    SELECT spend_date AS date, channel,
           CAST(sum(CAST(spend_amount AS DECIMAL(18,2))) AS DOUBLE) AS daily_spend_try
    FROM spend_cells WHERE spend_date >= DATE '2024-12-31' - INTERVAL 5 DAY
    GROUP BY spend_date, channel
),
new_subs AS (
    SELECT start_date AS date, count(*) AS n FROM subscription_dim_rows
    WHERE start_date IS NOT NULL GROUP BY start_date
)
SELECT spend.date, spend.channel, spend.daily_spend_try,
       CAST(COALESCE(new_subs.n, 0) AS BIGINT) AS daily_new_subscribers,
       CASE WHEN new_subs.n > 0 THEN spend.daily_spend_try / new_subs.n END AS daily_cac_try,
       CASE WHEN new_subs.n > 0 THEN spend.daily_spend_try / new_subs.n / 300.0 END AS cac_payback_months
FROM spend LEFT JOIN new_subs ON new_subs.date = spend.date
ORDER BY spend.date DESC, daily_cac_try DESC NULLS LAST, spend.channel
