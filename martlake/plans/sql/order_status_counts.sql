WITH {clean}
SELECT order_status, count(*) AS n_orders FROM orders GROUP BY order_status
