-- with: shipment_parsed
SELECT _id AS shipment_id, _order AS order_id, _user AS user_id, provider_name,
       collect_datetime, delivery_datetime, ingest_date
FROM shipment_parsed
