-- with: shipment_parsed
WITH v AS (
    SELECT DISTINCT ON (_id, ingest_date) _id, ingest_date,
           CASE WHEN delivery_datetime IS NOT NULL THEN 'delivered'
                WHEN collect_datetime IS NOT NULL THEN 'in_transit' ELSE 'processing' END AS st
    FROM shipment_parsed
),
spans AS (SELECT *, lead(ingest_date) OVER (PARTITION BY _id ORDER BY ingest_date) AS until FROM v),
days AS (
    SELECT CAST(unnest(generate_series((SELECT min(ingest_date) FROM shipments), DATE '2024-12-31',
                                       INTERVAL 1 DAY)) AS DATE) AS date
)
SELECT d.date, s.st AS latest_status, CAST(count(*) AS BIGINT) AS shipments
FROM days d JOIN spans s ON s.ingest_date <= d.date AND (s.until IS NULL OR d.date < s.until)
GROUP BY 1, 2
