-- Latest version of every click whose time can be read.
SELECT * FROM (
    SELECT _id, _user, trim(channel, ' ') AS channel, TRY_CAST(
        CASE WHEN regexp_matches(trim(clickedAt), '(Z|[+-]\d\d:?\d\d)$') THEN trim(clickedAt)
             ELSE trim(clickedAt) || 'Z' END AS TIMESTAMPTZ) AS clicked,
        DATE '1970-01-01' + CAST(floor(epoch_us(clicked) / 86400000000) AS INTEGER) AS day
    FROM ad_clicks QUALIFY row_number() OVER (PARTITION BY _id ORDER BY ingest_date DESC) = 1
) WHERE clicked IS NOT NULL
