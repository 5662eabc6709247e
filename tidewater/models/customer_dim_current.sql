-- with: users_latest, addresses_latest, cities_latest, states_latest, countries_latest, neighborhoods_latest, shop_orders_latest, subscriptions_latest
WITH cust AS (
    SELECT _id AS customer_id, DATE '1970-01-01' + CAST(floor(epoch_us(TRY_CAST(
        CASE WHEN regexp_matches(trim(createdAt), '(Z|[+-]\d\d:?\d\d)$') THEN trim(createdAt)
             ELSE trim(createdAt) || 'Z' END AS TIMESTAMPTZ)) / 86400000000) AS INTEGER) AS created_at_date
    FROM users_latest
),
addr AS (
    SELECT * FROM addresses_latest WHERE _user IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _user ORDER BY ingest_date DESC, _id DESC) = 1
),
ord AS (
    SELECT _user, min(d) AS first_order_date, max(d) AS last_order_date, count(*) AS total_orders
    FROM (SELECT _user, DATE '1970-01-01' + CAST(floor(epoch_us(TRY_CAST(
        CASE WHEN regexp_matches(trim(createdAt), '(Z|[+-]\d\d:?\d\d)$') THEN trim(createdAt)
             ELSE trim(createdAt) || 'Z' END AS TIMESTAMPTZ)) / 86400000000) AS INTEGER) AS d FROM shop_orders_latest WHERE _user IS NOT NULL)
    GROUP BY _user
),
sub AS (
    SELECT _user, bool_or(isActive) AS any_active FROM subscriptions_latest WHERE _user IS NOT NULL GROUP BY _user
)
SELECT cust.customer_id, cust.created_at_date, ci.name AS city_name, st.name AS state_name,
       co.name AS country_name, nb.name AS neighborhood_name, ord.first_order_date,
       ord.last_order_date, CAST(COALESCE(ord.total_orders, 0) AS BIGINT) AS total_orders,
       COALESCE(sub.any_active, false) AS is_active_subscriber
FROM cust
LEFT JOIN addr ON addr._user = cust.customer_id
LEFT JOIN cities_latest ci ON ci._id = addr._city
LEFT JOIN states_latest st ON st._id = addr._state
LEFT JOIN countries_latest co ON co._id = addr._country
LEFT JOIN neighborhoods_latest nb ON nb._id = addr._neighborhood
LEFT JOIN ord ON ord._user = cust.customer_id
LEFT JOIN sub ON sub._user = cust.customer_id
