WITH {clean},
paid AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid FROM payments GROUP BY order_id)
SELECT c.customer_unique_id,
       CAST(floor(date_diff('microsecond', max(o.order_purchase_timestamp), TIMESTAMP '2024-01-01 00:00:00') / 86400000000) AS BIGINT) AS recency_days,
       count(*) AS frequency, CAST(sum(p.paid) AS DOUBLE) AS monetary
FROM orders o JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN paid p ON p.order_id = o.order_id
WHERE o.order_status = 'delivered'
GROUP BY c.customer_unique_id
