SELECT _id AS user_id, createdAt AS created_at_timestamp, ingest_date
FROM users
