-- with: customer_dim_current
SELECT city_name, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE is_active_subscriber) AS BIGINT) AS subscribers,
       CAST(sum(total_orders) AS BIGINT) AS orders
FROM customer_dim_current
GROUP BY city_name
