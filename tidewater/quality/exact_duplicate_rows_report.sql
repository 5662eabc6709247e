SELECT source_table, CAST(total_rows AS BIGINT) AS total_rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(total_rows - distinct_rows AS BIGINT) AS duplicate_rows
FROM (
    SELECT 'countries' AS source_table, (SELECT count(*) FROM countries) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM countries)) AS distinct_rows
    UNION ALL SELECT 'states' AS source_table, (SELECT count(*) FROM states) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM states)) AS distinct_rows
    UNION ALL SELECT 'cities' AS source_table, (SELECT count(*) FROM cities) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM cities)) AS distinct_rows
    UNION ALL SELECT 'neighborhoods' AS source_table, (SELECT count(*) FROM neighborhoods) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM neighborhoods)) AS distinct_rows
    UNION ALL SELECT 'users' AS source_table, (SELECT count(*) FROM users) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS distinct_rows
    UNION ALL SELECT 'addresses' AS source_table, (SELECT count(*) FROM addresses) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM addresses)) AS distinct_rows
    UNION ALL SELECT 'subscriptions' AS source_table, (SELECT count(*) FROM subscriptions) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriptions)) AS distinct_rows
    UNION ALL SELECT 'shop_orders' AS source_table, (SELECT count(*) FROM shop_orders) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_rows
    UNION ALL SELECT 'shipments' AS source_table, (SELECT count(*) FROM shipments) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments)) AS distinct_rows
    UNION ALL SELECT 'marketing_spend' AS source_table, (SELECT count(*) FROM marketing_spend) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM marketing_spend)) AS distinct_rows
)
