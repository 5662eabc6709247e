-- Every distinct version of each subscription with its status and start date.
SELECT DISTINCT
    _id, _user, ingest_date,
    CASE WHEN isActive = false THEN 'inactive'
         WHEN isSkip = true THEN 'skipped'
         WHEN isActive = true THEN 'active'
         ELSE 'unknown' END AS status,
    DATE '1970-01-01' + CAST(floor(epoch_us(TRY_CAST(
        CASE WHEN regexp_matches(trim(startDate), '(Z|[+-]\d\d:?\d\d)$') THEN trim(startDate)
             ELSE trim(startDate) || 'Z' END AS TIMESTAMPTZ)) / 86400000000) AS INTEGER) AS start_date
FROM subscriptions
