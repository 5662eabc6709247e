-- with: subscription_dim_rows
SELECT subscription_id, customer_id, status, start_date, end_date, ingest_date
FROM subscription_dim_rows
