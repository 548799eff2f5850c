SELECT 'items_without_order' AS check_name, count(*) AS n FROM
  (SELECT DISTINCT order_id, order_item_id FROM order_items WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) OR order_id IS NULL)
UNION ALL SELECT 'items_without_product', count(*) FROM
  (SELECT DISTINCT order_id, order_item_id FROM order_items i
   WHERE i.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
UNION ALL SELECT 'orders_without_customer', count(*) FROM
  (SELECT DISTINCT order_id FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id))
UNION ALL SELECT 'payments_without_order', count(*) FROM
  (SELECT DISTINCT order_id, payment_sequential FROM order_payments y WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = y.order_id))
UNION ALL SELECT 'orders_without_items', count(*) FROM
  (SELECT DISTINCT order_id FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id))
UNION ALL SELECT 'orders_without_payment', count(*) FROM
  (SELECT DISTINCT order_id FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM order_payments y WHERE y.order_id = o.order_id))
