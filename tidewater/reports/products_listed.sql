-- Every version of each subscription with the entries of its products document.
SELECT _id, ingest_date, isActive, isSkip, json_extract_string(item, '$._product') AS product_id,
       COALESCE(TRY_CAST(json_extract_string(item, '$.quantity') AS BIGINT), 0) AS quantity
FROM (SELECT *, unnest(CAST(CASE WHEN json_valid(pj) AND json_type(pj) = 'ARRAY' THEN pj END AS JSON[])) AS item
      FROM (SELECT DISTINCT _id, ingest_date, isActive, isSkip,
                   replace(regexp_replace(products, 'ObjectId\(''([^'']*)''\)', '''\1''', 'g'), '''', '"') AS pj
            FROM subscriptions))
