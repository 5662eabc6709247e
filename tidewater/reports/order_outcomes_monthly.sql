-- with: fact_order_latest
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE payment_status = 'paid') AS BIGINT) AS paid,
       CAST(count(*) FILTER (WHERE payment_status = 'DELIVERED') AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE payment_status = 'pending') AS BIGINT) AS pending,
       CAST(count(*) FILTER (WHERE payment_status = 'cancelled') AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE payment_status = 'refunded') AS BIGINT) AS refunded,
       CAST(count(*) FILTER (WHERE payment_status IS NULL OR payment_status NOT IN
             ('paid', 'DELIVERED', 'pending', 'cancelled', 'refunded')) AS BIGINT) AS other,
       count(*) FILTER (WHERE payment_status IN ('paid', 'DELIVERED')) / count(*) AS paid_share
FROM fact_order_latest
WHERE order_date IS NOT NULL
GROUP BY 1
