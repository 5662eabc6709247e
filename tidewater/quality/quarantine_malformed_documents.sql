SELECT DISTINCT * FROM (
    SELECT 'shop_orders' AS source_table, _id AS record_id, ingest_date, 'price' AS document_column, price AS raw_text
    FROM shop_orders WHERE price IS NOT NULL AND NOT json_valid(replace(regexp_replace(regexp_replace(price, 'ObjectId\(''([^'']*)''\)', '''\1''', 'g'), 'datetime\.datetime\(([^)]+)\)', '''\1''', 'g'), '''', '"'))
    UNION ALL
    SELECT 'shop_orders' AS source_table, _id AS record_id, ingest_date, 'subscriptions' AS document_column, subscriptions AS raw_text
    FROM shop_orders WHERE subscriptions IS NOT NULL AND NOT json_valid(replace(regexp_replace(regexp_replace(subscriptions, 'ObjectId\(''([^'']*)''\)', '''\1''', 'g'), 'datetime\.datetime\(([^)]+)\)', '''\1''', 'g'), '''', '"'))
    UNION ALL
    SELECT 'subscriptions' AS source_table, _id AS record_id, ingest_date, 'products' AS document_column, products AS raw_text
    FROM subscriptions WHERE products IS NOT NULL AND NOT json_valid(replace(regexp_replace(regexp_replace(products, 'ObjectId\(''([^'']*)''\)', '''\1''', 'g'), 'datetime\.datetime\(([^)]+)\)', '''\1''', 'g'), '''', '"'))
    UNION ALL
    SELECT 'shipments' AS source_table, _id AS record_id, ingest_date, 'details' AS document_column, details AS raw_text
    FROM shipments WHERE details IS NOT NULL AND NOT json_valid(replace(regexp_replace(regexp_replace(details, 'ObjectId\(''([^'']*)''\)', '''\1''', 'g'), 'datetime\.datetime\(([^)]+)\)', '''\1''', 'g'), '''', '"'))
    UNION ALL
    SELECT 'shipments' AS source_table, _id AS record_id, ingest_date, 'label' AS document_column, label AS raw_text
    FROM shipments WHERE label IS NOT NULL AND NOT json_valid(replace(regexp_replace(regexp_replace(label, 'ObjectId\(''([^'']*)''\)', '''\1''', 'g'), 'datetime\.datetime\(([^)]+)\)', '''\1''', 'g'), '''', '"'))
)
