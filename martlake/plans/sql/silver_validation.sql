WITH broken AS (
  SELECT 'order_items' AS table_name, order_id, order_item_id AS line_no, landed_at, [
      CASE WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) THEN 'missing_order' END,
      CASE WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'missing_product' END,
      CASE WHEN price IS NULL OR freight_value IS NULL THEN 'missing_value' END,
      CASE WHEN price < 0 OR freight_value < 0 THEN 'negative_value' END] AS rules
  FROM (SELECT DISTINCT * FROM order_items)
  UNION ALL
  SELECT 'shop_orders', order_id, NULL, landed_at, [
      CASE WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN 'missing_customer' END,
      CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NULL THEN 'missing_delivery' END,
      CASE WHEN order_approved_at < order_purchase_timestamp
             OR order_delivered_carrier_date < greatest(order_purchase_timestamp, order_approved_at)
             OR order_delivered_customer_date < greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date) THEN 'time_order' END]
  FROM (SELECT DISTINCT * FROM shop_orders)
  UNION ALL
  SELECT 'order_payments', order_id, payment_sequential, landed_at, [
      CASE WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) THEN 'missing_order' END,
      CASE WHEN payment_value IS NULL THEN 'missing_value' END,
      CASE WHEN payment_value < 0 THEN 'negative_value' END]
  FROM (SELECT DISTINCT * FROM order_payments))
SELECT table_name, order_id, line_no, landed_at, list_filter(rules, lambda r: r IS NOT NULL) AS broken_rules
FROM broken WHERE len(list_filter(rules, lambda r: r IS NOT NULL)) > 0
