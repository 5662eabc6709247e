-- with: order_parts
SELECT * FROM order_parts
