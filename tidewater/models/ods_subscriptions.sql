SELECT _id, _user, createdAt, isActive, isSkip, nextOrderDate, startDate, totalQuantity,
       ingest_date,
       replace(regexp_replace(products, 'ObjectId\(''([^'']*)''\)', '''\1''', 'g'), '''', '"')
           AS products_json_string
FROM subscriptions
