-- with: products_listed, subscriptions_latest
WITH listed AS (
    SELECT DISTINCT _id, product_id FROM products_listed JOIN subscriptions_latest USING (_id, ingest_date)
    WHERE products_listed.isActive AND products_listed.isSkip IS DISTINCT FROM true AND product_id IS NOT NULL
),
n AS (SELECT count(DISTINCT _id) AS n FROM listed),
each AS (SELECT product_id, count(*) AS k FROM listed GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS subscriptions
    FROM listed a JOIN listed b ON a._id = b._id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, subscriptions, subscriptions / n AS support,
       (subscriptions / n) / ((a.k / n) * (b.k / n)) AS lift
FROM pairs CROSS JOIN n JOIN each a ON a.product_id = product_a JOIN each b ON b.product_id = product_b
