-- Every field of every record version as a row of its own, compared with the version before.
WITH fields AS (
    SELECT 'countries' AS source_table, * FROM (SELECT DISTINCT _id, ingest_date, CAST(COLUMNS(* EXCLUDE (_id, ingest_date)) AS VARCHAR) FROM countries)
        UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (_id, ingest_date))))
    UNION ALL
    SELECT 'states' AS source_table, * FROM (SELECT DISTINCT _id, ingest_date, CAST(COLUMNS(* EXCLUDE (_id, ingest_date)) AS VARCHAR) FROM states)
        UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (_id, ingest_date))))
    UNION ALL
    SELECT 'cities' AS source_table, * FROM (SELECT DISTINCT _id, ingest_date, CAST(COLUMNS(* EXCLUDE (_id, ingest_date)) AS VARCHAR) FROM cities)
        UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (_id, ingest_date))))
    UNION ALL
    SELECT 'neighborhoods' AS source_table, * FROM (SELECT DISTINCT _id, ingest_date, CAST(COLUMNS(* EXCLUDE (_id, ingest_date)) AS VARCHAR) FROM neighborhoods)
        UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (_id, ingest_date))))
    UNION ALL
    SELECT 'users' AS source_table, * FROM (SELECT DISTINCT _id, ingest_date, CAST(COLUMNS(* EXCLUDE (_id, ingest_date)) AS VARCHAR) FROM users)
        UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (_id, ingest_date))))
    UNION ALL
    SELECT 'addresses' AS source_table, * FROM (SELECT DISTINCT _id, ingest_date, CAST(COLUMNS(* EXCLUDE (_id, ingest_date)) AS VARCHAR) FROM addresses)
        UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (_id, ingest_date))))
    UNION ALL
    SELECT 'subscriptions' AS source_table, * FROM (SELECT DISTINCT _id, ingest_date, CAST(COLUMNS(* EXCLUDE (_id, ingest_date)) AS VARCHAR) FROM subscriptions)
        UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (_id, ingest_date))))
    UNION ALL
    SELECT 'shop_orders' AS source_table, * FROM (SELECT DISTINCT _id, ingest_date, CAST(COLUMNS(* EXCLUDE (_id, ingest_date)) AS VARCHAR) FROM shop_orders)
        UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (_id, ingest_date))))
    UNION ALL
    SELECT 'shipments' AS source_table, * FROM (SELECT DISTINCT _id, ingest_date, CAST(COLUMNS(* EXCLUDE (_id, ingest_date)) AS VARCHAR) FROM shipments)
        UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (_id, ingest_date))))
),
compared AS (
    SELECT *, lag(new_value) OVER versions AS old_value, row_number() OVER versions AS version FROM fields
    WINDOW versions AS (PARTITION BY source_table, _id, column_name ORDER BY ingest_date)
)
SELECT source_table, _id AS record_id, ingest_date, 'changed' AS change, column_name, old_value, new_value
FROM compared WHERE version > 1 AND old_value IS DISTINCT FROM new_value
UNION ALL
SELECT DISTINCT source_table, _id, ingest_date, 'new', NULL, NULL, NULL FROM compared WHERE version = 1
