-- with: spend_cells
-- Final amount per channel and day: the one from the newest load reporting it.
SELECT channel, spend_date, arg_max(spend_amount, load_date) AS spend_amount,
       max(load_date) AS load_date
FROM spend_cells
GROUP BY channel, spend_date
