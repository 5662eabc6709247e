-- with: subscriptions_latest
WITH cur AS (
    SELECT _id, replace(regexp_replace(products, 'ObjectId\(''([^'']*)''\)', '''\1''', 'g'), '''', '"') AS pj
    FROM subscriptions_latest
    WHERE isActive IS NOT DISTINCT FROM true AND isSkip IS DISTINCT FROM true
),
items AS (
    SELECT _id, unnest(CAST(CASE WHEN json_valid(pj) AND json_type(pj) = 'ARRAY' THEN pj END AS JSON[])) AS item
    FROM cur
)
SELECT json_extract_string(item, '$._product') AS product_id,
       CAST(count(DISTINCT _id) AS BIGINT) AS subscriptions,
       CAST(COALESCE(sum(TRY_CAST(json_extract_string(item, '$.quantity') AS BIGINT)), 0) AS BIGINT) AS total_quantity
FROM items
GROUP BY 1
