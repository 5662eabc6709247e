-- with: spend_latest
SELECT channel, spend_date, spend_amount, load_date FROM spend_latest
