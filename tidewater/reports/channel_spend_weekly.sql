-- with: spend_latest
WITH w AS (
    SELECT CAST(date_trunc('week', spend_date) AS DATE) AS week_start, channel,
           sum(CAST(spend_amount AS DECIMAL(18,2))) AS s
    FROM spend_latest GROUP BY 1, 2
)
SELECT week_start, channel, CAST(s AS DOUBLE) AS spend_try,
       CASE WHEN sum(s) OVER (PARTITION BY week_start) <> 0
            THEN CAST(s AS DOUBLE) / CAST(sum(s) OVER (PARTITION BY week_start) AS DOUBLE) END AS share_of_week
FROM w
