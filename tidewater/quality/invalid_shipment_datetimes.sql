WITH calls AS (
    SELECT _id, ingest_date,
           unnest(regexp_extract_all(details, '''(collectDate|deliveryDate)'': datetime\.datetime\(([^)]*)\)', 1)) AS field,
           unnest(regexp_extract_all(details, '''(collectDate|deliveryDate)'': datetime\.datetime\(([^)]*)\)', 2)) AS args
    FROM shipments
),
checked AS (
    SELECT *, string_split(args, ', ') AS p FROM calls
)
SELECT DISTINCT ON (_id, ingest_date, field) _id AS shipment_id, ingest_date, field, args
FROM checked
WHERE try(make_timestamp(TRY_CAST(p[1] AS BIGINT), TRY_CAST(p[2] AS BIGINT), TRY_CAST(p[3] AS BIGINT),
                         TRY_CAST(p[4] AS BIGINT), TRY_CAST(p[5] AS BIGINT), 0)) IS NULL
