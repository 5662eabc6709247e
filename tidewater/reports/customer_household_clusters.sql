-- with: addresses_latest
WITH RECURSIVE used AS (
    SELECT DISTINCT _user, addr FROM (
        SELECT _user, _deliveryAddress AS addr FROM shop_orders
        UNION ALL SELECT _user, _invoiceAddress FROM shop_orders)
    WHERE _user IS NOT NULL AND addr IS NOT NULL
),
links AS (
    SELECT DISTINCT u._user AS a, a2._user AS b
    FROM used u JOIN addresses_latest a2 ON a2._id = u.addr
    WHERE a2._user IS NOT NULL AND a2._user <> u._user
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(node, label) AS (
    SELECT a, a FROM edges
    UNION
    SELECT e.b, r.label FROM reach r JOIN edges e ON e.a = r.node
),
comp AS (SELECT node, min(label) AS cluster_id FROM reach GROUP BY node)
SELECT node AS user_id, cluster_id,
       CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size
FROM comp
