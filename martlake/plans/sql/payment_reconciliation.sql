WITH {clean},
it AS (SELECT order_id, coalesce(sum(CAST(price AS DECIMAL(18,2))), 0) + coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0) AS due,
              bool_or(price IS NULL OR freight_value IS NULL) AS item_null
       FROM items GROUP BY order_id),
pa AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid, bool_or(payment_value IS NULL) AS pay_null
       FROM payments GROUP BY order_id)
SELECT o.order_id, CAST(it.due AS DOUBLE) AS due, CAST(coalesce(pa.paid, 0) AS DOUBLE) AS paid,
       CAST(coalesce(pa.paid, 0) - it.due AS DOUBLE) AS difference, it.item_null OR coalesce(pa.pay_null, false) AS has_null
FROM orders o JOIN it ON it.order_id = o.order_id LEFT JOIN pa ON pa.order_id = o.order_id
WHERE abs(coalesce(pa.paid, 0) - it.due) > 0.01
