-- Shipments with carrier and minute-precision collect and delivery times.
SELECT *,
    try(make_timestamp(TRY_CAST(cp[1] AS BIGINT), TRY_CAST(cp[2] AS BIGINT), TRY_CAST(cp[3] AS BIGINT),
                       TRY_CAST(cp[4] AS BIGINT), TRY_CAST(cp[5] AS BIGINT), 0)) AS collect_datetime,
    try(make_timestamp(TRY_CAST(dp[1] AS BIGINT), TRY_CAST(dp[2] AS BIGINT), TRY_CAST(dp[3] AS BIGINT),
                       TRY_CAST(dp[4] AS BIGINT), TRY_CAST(dp[5] AS BIGINT), 0)) AS delivery_datetime
FROM (
    SELECT *,
        string_split(CASE WHEN json_valid(dj) THEN json_extract_string(dj, '$.collectDate') END, ', ') AS cp,
        string_split(CASE WHEN json_valid(dj) THEN json_extract_string(dj, '$.deliveryDate') END, ', ') AS dp,
        CASE WHEN json_valid(lj) THEN json_extract_string(lj, '$.provider') END AS provider_name
    FROM (
        SELECT *,
            replace(regexp_replace(details, 'datetime\.datetime\(([^)]+)\)', '''\1''', 'g'), '''', '"') AS dj,
            replace(label, '''', '"') AS lj
        FROM shipments
    )
)
