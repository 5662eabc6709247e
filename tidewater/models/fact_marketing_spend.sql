-- with: spend_cells
SELECT spend_date AS date, channel, spend_amount AS spend_try, CAST(NULL AS BIGINT) AS clicks
FROM spend_cells
