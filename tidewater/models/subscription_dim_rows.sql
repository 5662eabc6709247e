-- Subscription dimension from each subscription's latest export.
SELECT
    _id AS subscription_id,
    _user AS customer_id,
    CASE WHEN isActive = false THEN 'inactive'
         WHEN isSkip = true THEN 'skipped'
         WHEN isActive = true THEN 'active'
         ELSE 'unknown' END AS status,
    DATE '1970-01-01' + CAST(floor(epoch_us(TRY_CAST(
        CASE WHEN regexp_matches(trim(startDate), '(Z|[+-]\d\d:?\d\d)$') THEN trim(startDate)
             ELSE trim(startDate) || 'Z' END AS TIMESTAMPTZ)) / 86400000000) AS INTEGER) AS start_date,
    CASE WHEN isActive = false THEN ingest_date END AS end_date,
    ingest_date
FROM subscriptions
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY ingest_date DESC) = 1
