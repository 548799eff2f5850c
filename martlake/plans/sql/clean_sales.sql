WITH {clean},
worth AS (SELECT *, coalesce(CAST(price AS DECIMAL(18,2)), 0) + coalesce(CAST(freight_value AS DECIMAL(18,2)), 0) AS value FROM items),
paid AS (SELECT order_id, sum(coalesce(CAST(payment_value AS DECIMAL(18,2)), 0)) AS total FROM payments GROUP BY 1),
category AS (SELECT product_id, min(trim(regexp_replace(lower(nfc_normalize(product_category_name)), '\s+', ' ', 'g'))) AS name FROM products GROUP BY 1)
SELECT i.order_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
       o.order_delivered_customer_date, o.order_estimated_delivery_date, c.customer_unique_id,
       trim(regexp_replace(lower(nfc_normalize(c.customer_city)), '\s+', ' ', 'g')) AS customer_city, i.order_item_id, g.name AS product_category_name,
       i.shipping_limit_date, i.price, i.freight_value,
       CAST(coalesce(p.total, 0) AS DOUBLE) * CASE WHEN sum(i.value) OVER w = 0 THEN 1.0 / count(*) OVER w
         ELSE CAST(i.value AS DOUBLE) / CAST(sum(i.value) OVER w AS DOUBLE) END AS paid
FROM worth i LEFT JOIN orders o ON o.order_id = i.order_id LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN category g ON g.product_id = i.product_id LEFT JOIN paid p ON p.order_id = i.order_id
WINDOW w AS (PARTITION BY i.order_id)
