-- with: subscription_dim_rows, customer_dim_current
SELECT c.city_name, CAST(count(*) AS BIGINT) AS active_subscriber_count
FROM subscription_dim_rows s
JOIN customer_dim_current c ON c.customer_id = s.customer_id
WHERE s.status = 'active' AND s.start_date >= DATE '2024-12-31' - INTERVAL 30 DAY AND s.end_date IS NULL
GROUP BY c.city_name
ORDER BY active_subscriber_count DESC, c.city_name ASC NULLS LAST
LIMIT 10
