WITH ids AS (SELECT DISTINCT _id AS user_id FROM users),
per_user AS (SELECT _user, count(DISTINCT _id) AS n FROM shop_orders WHERE _user IS NOT NULL GROUP BY _user)
SELECT CAST(COALESCE(p.n, 0) AS BIGINT) AS orders_per_customer, CAST(count(*) AS BIGINT) AS customers
FROM ids LEFT JOIN per_user p ON p._user = ids.user_id
GROUP BY 1
