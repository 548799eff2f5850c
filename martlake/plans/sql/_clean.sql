-- Shared cleaned inputs: distinct items, latest order versions, distinct payments.
items AS (SELECT DISTINCT * FROM order_items),
orders AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) = 1),
payments AS (SELECT DISTINCT * FROM order_payments)
