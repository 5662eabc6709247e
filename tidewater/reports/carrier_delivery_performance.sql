-- with: shipments_latest_parsed
WITH t AS (
    SELECT provider_name, delivery_datetime, date_diff('minute', collect_datetime, delivery_datetime) AS m
    FROM shipments_latest_parsed
)
SELECT provider_name AS carrier, CAST(count(*) AS BIGINT) AS shipments,
       CAST(count(delivery_datetime) AS BIGINT) AS delivered,
       sum(m) / count(m) / 60.0 AS avg_delivery_hours,
       CASE WHEN count(m) > 0 THEN count(*) FILTER (WHERE m <= 4320) / count(m) END AS share_within_72h
FROM t GROUP BY provider_name
