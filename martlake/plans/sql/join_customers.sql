SELECT o.order_id, o.customer_id, o.order_status, c.customer_unique_id, c.customer_city
FROM shop_orders o LEFT JOIN customers c ON c.customer_id = o.customer_id
