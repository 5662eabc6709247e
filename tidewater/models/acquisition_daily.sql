-- with: spend_cells, subscriptions_daily_brute
SELECT sp.date, sp.daily_marketing_spend_try,
       CAST(CASE WHEN sd.new_subscribers > 0 THEN sd.new_subscribers ELSE 0 END AS BIGINT) AS daily_new_subscribers,
       CASE WHEN sd.new_subscribers > 0 THEN sp.daily_marketing_spend_try / sd.new_subscribers END AS daily_cac_try
FROM (SELECT spend_date AS date,
             CAST(sum(CAST(spend_amount AS DECIMAL(18,2))) AS DOUBLE) AS daily_marketing_spend_try
      FROM spend_cells GROUP BY spend_date) sp
LEFT JOIN subscriptions_daily_brute sd ON sd.date = sp.date
