SELECT _id AS order_id, _user AS user_id, _deliveryAddress AS delivery_address_id,
       _invoiceAddress AS invoice_address_id, createdAt AS created_at_timestamp,
       oneTimePurchase AS is_one_time_purchase, status, ingest_date,
       replace(price, '''', '"') AS price_json_string,
       replace(regexp_replace(subscriptions, 'ObjectId\(''([^'']*)''\)', '''\1''', 'g'), '''', '"')
           AS subscriptions_json_string
FROM shop_orders
