WITH v AS (
    SELECT DISTINCT ON (_id, ingest_date) _id, ingest_date, isActive, isSkip FROM subscriptions
),
s AS (
    SELECT *, row_number() OVER w AS rn, lag(isActive) OVER w AS pa, lag(isSkip) OVER w AS ps
    FROM v WINDOW w AS (PARTITION BY _id ORDER BY ingest_date)
),
e AS (
    SELECT CAST(date_trunc('month', ingest_date) AS DATE) AS month,
           CASE WHEN rn = 1 THEN 'started'
                WHEN isActive IS NOT DISTINCT FROM false AND pa IS DISTINCT FROM false THEN 'cancelled'
                WHEN isActive IS DISTINCT FROM false AND isSkip IS NOT DISTINCT FROM true
                     AND ps IS DISTINCT FROM true THEN 'skipped'
                WHEN isActive IS DISTINCT FROM false AND isSkip IS DISTINCT FROM true
                     AND ps IS NOT DISTINCT FROM true THEN 'resumed' END AS event
    FROM s
)
SELECT month, event, CAST(count(*) AS BIGINT) AS events FROM e WHERE event IS NOT NULL GROUP BY 1, 2
