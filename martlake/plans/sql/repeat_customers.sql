WITH {clean}
SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n_orders,
       min(o.order_purchase_timestamp) AS first_purchase, max(o.order_purchase_timestamp) AS last_purchase
FROM orders o JOIN customers c ON c.customer_id = o.customer_id
GROUP BY c.customer_unique_id HAVING count(DISTINCT o.order_id) >= 2
