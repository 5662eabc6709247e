-- with: products_listed
-- The version known at each month's end, and the products that it lists.
WITH months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', (SELECT min(ingest_date) FROM subscriptions)),
                                       DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
),
known AS (
    SELECT month, _id, max(ingest_date) AS ingest_date FROM months JOIN subscriptions ON ingest_date <= last_day(month)
    GROUP BY month, _id
),
totals AS (
    SELECT month, product_id, count(DISTINCT _id) AS subscriptions, CAST(sum(quantity) AS BIGINT) AS units
    FROM known JOIN products_listed USING (_id, ingest_date)
    WHERE isActive AND isSkip IS DISTINCT FROM true AND product_id IS NOT NULL
    GROUP BY month, product_id
)
SELECT *, CASE WHEN sum(units) OVER (PARTITION BY month) <> 0 THEN units / sum(units) OVER (PARTITION BY month) END AS unit_share
FROM totals
