WITH {clean}
SELECT c.customer_state, count(*) AS n_delivered,
       avg(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0) AS avg_days,
       max(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0) AS max_days,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS n_late
FROM orders o LEFT JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY c.customer_state
