WITH m AS (
    SELECT 'countries' AS source_table, max(ingest_date) AS max_ingest_date FROM countries
    UNION ALL SELECT 'states' AS source_table, max(ingest_date) AS max_ingest_date FROM states
    UNION ALL SELECT 'cities' AS source_table, max(ingest_date) AS max_ingest_date FROM cities
    UNION ALL SELECT 'neighborhoods' AS source_table, max(ingest_date) AS max_ingest_date FROM neighborhoods
    UNION ALL SELECT 'users' AS source_table, max(ingest_date) AS max_ingest_date FROM users
    UNION ALL SELECT 'addresses' AS source_table, max(ingest_date) AS max_ingest_date FROM addresses
    UNION ALL SELECT 'subscriptions' AS source_table, max(ingest_date) AS max_ingest_date FROM subscriptions
    UNION ALL SELECT 'shop_orders' AS source_table, max(ingest_date) AS max_ingest_date FROM shop_orders
    UNION ALL SELECT 'shipments' AS source_table, max(ingest_date) AS max_ingest_date FROM shipments
    UNION ALL SELECT 'marketing_spend' AS source_table, max(ingest_date) AS max_ingest_date FROM marketing_spend
)
SELECT source_table, max_ingest_date,
       CAST(floor((epoch(TIMESTAMPTZ '2025-01-01 12:00:00+00') - epoch(CAST(max_ingest_date AS TIMESTAMP))) / 3600) AS BIGINT) AS age_hours,
       CASE WHEN max_ingest_date IS NULL THEN 'error'
            WHEN floor((epoch(TIMESTAMPTZ '2025-01-01 12:00:00+00') - epoch(CAST(max_ingest_date AS TIMESTAMP))) / 3600) > 48 THEN 'error'
            WHEN floor((epoch(TIMESTAMPTZ '2025-01-01 12:00:00+00') - epoch(CAST(max_ingest_date AS TIMESTAMP))) / 3600) > 24 THEN 'warn'
            ELSE 'pass' END AS status
FROM m
