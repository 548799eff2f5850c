WITH {clean}
SELECT i.seller_id, count(*) AS n_items,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS n_late,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) / count(*) AS late_rate
FROM items i JOIN orders o ON o.order_id = i.order_id
WHERE i.seller_id IS NOT NULL AND o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY i.seller_id
