-- with: fact_order_rows, subscription_dim_rows
SELECT 'dim_customer' AS model, 'customer_id' AS key_column, customer_id AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM (
    SELECT u._id AS customer_id
    FROM users u
    LEFT JOIN (SELECT * FROM addresses WHERE _user IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY _user ORDER BY ingest_date DESC, _id DESC) = 1) a
      ON a._user = u._id
    LEFT JOIN cities c ON c._id = a._city
    LEFT JOIN states s ON s._id = a._state
    LEFT JOIN countries k ON k._id = a._country
    LEFT JOIN neighborhoods n ON n._id = a._neighborhood
)
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_subscription', 'subscription_id', subscription_id, CAST(count(*) AS BIGINT)
FROM subscription_dim_rows WHERE subscription_id IS NOT NULL GROUP BY subscription_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_order', 'order_id', order_id, CAST(count(*) AS BIGINT)
FROM fact_order_rows WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
