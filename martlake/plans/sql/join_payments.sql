SELECT i.order_id, i.order_item_id, i.price, y.payment_type, y.payment_value
FROM order_items i LEFT JOIN order_payments y ON y.order_id = i.order_id
