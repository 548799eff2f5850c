SELECT i.order_id, i.order_item_id, i.product_id, i.price, p.product_category_name
FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id
