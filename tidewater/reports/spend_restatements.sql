-- with: spend_cells
WITH d AS (SELECT DISTINCT channel, spend_date, load_date, spend_amount FROM spend_cells)
SELECT channel, spend_date, CAST(count(DISTINCT load_date) AS BIGINT) AS loads,
       arg_min(spend_amount, load_date) AS first_amount, arg_max(spend_amount, load_date) AS last_amount,
       arg_max(spend_amount, load_date) - arg_min(spend_amount, load_date) AS change
FROM d GROUP BY channel, spend_date
HAVING count(DISTINCT load_date) >= 2 AND count(DISTINCT spend_amount) > 1
