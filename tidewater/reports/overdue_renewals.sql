-- with: shop_orders_latest
-- Each due renewal with the first order of its subscription on or after that day.
WITH versions AS (
    SELECT DISTINCT _id, _user, isActive, isSkip, nextOrderDate, ingest_date FROM subscriptions
),
dated AS (
    SELECT *, lead(ingest_date) OVER (PARTITION BY _id ORDER BY ingest_date) AS replaced,
           CAST(timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(trim(nextOrderDate), '(Z|[+-]\d\d:?\d\d)$') THEN trim(nextOrderDate)
                ELSE trim(nextOrderDate) || 'Z' END AS TIMESTAMPTZ)) AS DATE) AS due_date
    FROM versions
),
ordered AS (
    SELECT DISTINCT unnest(CAST(CASE WHEN json_valid(ids) AND json_type(ids) = 'ARRAY' THEN ids END AS VARCHAR[])) AS _id, day
    FROM (SELECT replace(regexp_replace(subscriptions, 'ObjectId\(''([^'']*)''\)', '''\1''', 'g'), '''', '"') AS ids,
                 CAST(timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(trim(createdAt), '(Z|[+-]\d\d:?\d\d)$') THEN trim(createdAt)
                      ELSE trim(createdAt) || 'Z' END AS TIMESTAMPTZ)) AS DATE) AS day
          FROM shop_orders_latest)
)
SELECT d._id AS subscription_id, d._user AS customer_id, due_date, min(day) AS next_order_date,
       CAST(min(day) - due_date AS INTEGER) AS days_late
FROM dated d LEFT JOIN ordered o ON o._id = d._id AND o.day >= due_date
WHERE isActive AND isSkip IS DISTINCT FROM true AND due_date <= DATE '2024-12-31'
  AND ingest_date <= due_date AND (replaced IS NULL OR due_date < replaced)
GROUP BY d._id, d._user, due_date
HAVING min(day) IS DISTINCT FROM due_date
