-- with: subscriptions_latest
SELECT order_date, CAST(count(*) AS BIGINT) AS subscriptions,
       CAST(COALESCE(sum(totalQuantity), 0) AS BIGINT) AS total_quantity
FROM (
    SELECT totalQuantity,
        DATE '1970-01-01' + CAST(floor(epoch_us(TRY_CAST(
            CASE WHEN regexp_matches(trim(nextOrderDate), '(Z|[+-]\d\d:?\d\d)$') THEN trim(nextOrderDate)
                 ELSE trim(nextOrderDate) || 'Z' END AS TIMESTAMPTZ)) / 86400000000) AS INTEGER) AS order_date
    FROM subscriptions_latest
    WHERE isActive IS NOT DISTINCT FROM true AND isSkip IS DISTINCT FROM true AND nextOrderDate IS NOT NULL
)
WHERE order_date >= DATE '2024-12-31'
GROUP BY order_date
