WITH v AS (SELECT DISTINCT ON (_id, ingest_date) _id, ingest_date, status FROM shop_orders),
s AS (
    SELECT status, lag(status) OVER w AS prev, row_number() OVER w AS rn
    FROM v WINDOW w AS (PARTITION BY _id ORDER BY ingest_date)
)
SELECT prev AS from_status, status AS to_status, CAST(count(*) AS BIGINT) AS transitions
FROM s WHERE rn = 1 OR prev IS DISTINCT FROM status
GROUP BY 1, 2
