SELECT _id AS shipment_id, max(_order) AS order_id, min(ingest_date) AS first_ingest_date
FROM shipments
GROUP BY _id
HAVING max(_order) IS NOT NULL AND max(_order) NOT IN (SELECT _id FROM shop_orders)
