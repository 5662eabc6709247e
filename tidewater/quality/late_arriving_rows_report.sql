SELECT source_table, lag_days, CAST(count(*) AS BIGINT) AS records
FROM (
    SELECT 'users' AS source_table, CAST(first_load - created AS INTEGER) AS lag_days
    FROM (SELECT _id, ingest_date AS first_load, DATE '1970-01-01' + CAST(floor(epoch_us(TRY_CAST(CASE WHEN regexp_matches(trim(createdAt), '(Z|[+-]\d\d:?\d\d)$') THEN trim(createdAt) ELSE trim(createdAt) || 'Z' END AS TIMESTAMPTZ)) / 86400000000) AS INTEGER) AS created FROM users
          QUALIFY row_number() OVER (PARTITION BY _id ORDER BY ingest_date) = 1)
    UNION ALL
    SELECT 'subscriptions' AS source_table, CAST(first_load - created AS INTEGER) AS lag_days
    FROM (SELECT _id, ingest_date AS first_load, DATE '1970-01-01' + CAST(floor(epoch_us(TRY_CAST(CASE WHEN regexp_matches(trim(createdAt), '(Z|[+-]\d\d:?\d\d)$') THEN trim(createdAt) ELSE trim(createdAt) || 'Z' END AS TIMESTAMPTZ)) / 86400000000) AS INTEGER) AS created FROM subscriptions
          QUALIFY row_number() OVER (PARTITION BY _id ORDER BY ingest_date) = 1)
    UNION ALL
    SELECT 'shop_orders' AS source_table, CAST(first_load - created AS INTEGER) AS lag_days
    FROM (SELECT _id, ingest_date AS first_load, DATE '1970-01-01' + CAST(floor(epoch_us(TRY_CAST(CASE WHEN regexp_matches(trim(createdAt), '(Z|[+-]\d\d:?\d\d)$') THEN trim(createdAt) ELSE trim(createdAt) || 'Z' END AS TIMESTAMPTZ)) / 86400000000) AS INTEGER) AS created FROM shop_orders
          QUALIFY row_number() OVER (PARTITION BY _id ORDER BY ingest_date) = 1)
)
GROUP BY 1, 2
