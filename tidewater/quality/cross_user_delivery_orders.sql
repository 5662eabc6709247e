-- with: shop_orders_latest, addresses_latest
SELECT o._id AS order_id, o._user AS order_user_id, a._id AS address_id, a._user AS address_user_id
FROM shop_orders_latest o JOIN addresses_latest a ON a._id = o._deliveryAddress
WHERE o._user IS NOT NULL AND a._user IS NOT NULL AND o._user <> a._user
