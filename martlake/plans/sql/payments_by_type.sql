WITH {gold}
SELECT payment_type, count(*) AS n_payments, CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS paid
FROM (SELECT *, min(order_item_id) OVER (PARTITION BY order_id) AS first_item FROM gold) t
WHERE order_item_id = first_item AND payment_type IS NOT NULL
GROUP BY payment_type
