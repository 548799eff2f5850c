-- Signed difference between gold before and after the rows that landed from July 2023 on.
WITH {gold},
early AS (
  SELECT i.order_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
         o.order_delivered_customer_date, o.order_estimated_delivery_date, y.payment_type, y.payment_value,
         c.customer_unique_id, c.customer_city, i.order_item_id, p.product_category_name, i.shipping_limit_date,
         i.price, i.freight_value
  FROM (SELECT * FROM order_items WHERE landed_at < TIMESTAMP '2023-07-01') i
  LEFT JOIN (SELECT * FROM shop_orders WHERE landed_at < TIMESTAMP '2023-07-01') o ON o.order_id = i.order_id
  LEFT JOIN products p ON p.product_id = i.product_id
  LEFT JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN (SELECT * FROM order_payments WHERE landed_at < TIMESTAMP '2023-07-01') y ON y.order_id = i.order_id)
SELECT * FROM (
  SELECT * EXCLUDE (n), CAST(sum(n) AS BIGINT) AS change
  FROM (SELECT *, 1 AS n FROM gold UNION ALL SELECT *, -1 FROM early) GROUP BY ALL)
WHERE change <> 0
