WITH inactive AS (
  SELECT c.customer_unique_id FROM customers c JOIN shop_orders o ON o.customer_id = c.customer_id
  GROUP BY 1 HAVING max(o.order_purchase_timestamp) < TIMESTAMP '2022-01-01'),
remaining AS (SELECT * FROM customers WHERE customer_unique_id IS NULL OR customer_unique_id NOT IN (SELECT customer_unique_id FROM inactive WHERE customer_unique_id IS NOT NULL))
SELECT i.order_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
       o.order_delivered_customer_date, o.order_estimated_delivery_date, y.payment_type, y.payment_value,
       c.customer_unique_id, c.customer_city, i.order_item_id, p.product_category_name, i.shipping_limit_date,
       i.price, i.freight_value
FROM order_items i
LEFT JOIN shop_orders o ON o.order_id = i.order_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN remaining c ON c.customer_id = o.customer_id
LEFT JOIN order_payments y ON y.order_id = i.order_id
