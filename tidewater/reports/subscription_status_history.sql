-- with: subscription_versions
WITH starts AS (
    -- A period starts where the status differs from the version before.
    SELECT *, lag(status) OVER (PARTITION BY _id ORDER BY ingest_date) IS DISTINCT FROM status AS opens
    FROM subscription_versions
), periods AS (
    SELECT _id, status, ingest_date AS valid_from,
           lead(ingest_date) OVER (PARTITION BY _id ORDER BY ingest_date) AS valid_to
    FROM starts WHERE opens
)
SELECT p._id AS subscription_id,
       (SELECT arg_max_null(v._user, v.ingest_date) FROM subscription_versions v
        WHERE v._id = p._id AND v.ingest_date >= p.valid_from
          AND (p.valid_to IS NULL OR v.ingest_date < p.valid_to)) AS customer_id,
       status, valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods p
