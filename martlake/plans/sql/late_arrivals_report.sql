WITH {clean},
landed AS (SELECT 'order_items' AS table_name, order_id, landed_at FROM order_items
           UNION ALL SELECT 'shop_orders', order_id, landed_at FROM shop_orders
           UNION ALL SELECT 'order_payments', order_id, landed_at FROM order_payments)
SELECT l.table_name, CAST(date_trunc('month', l.landed_at) AS DATE) AS landed_month, count(*) AS n_rows,
       count(*) FILTER (WHERE date_diff('microsecond', o.order_purchase_timestamp, l.landed_at) > 30 * 86400000000) AS n_late
FROM landed l JOIN orders o ON o.order_id = l.order_id GROUP BY 1, 2
