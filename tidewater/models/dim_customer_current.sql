-- with: customer_dim_current
SELECT * FROM customer_dim_current
