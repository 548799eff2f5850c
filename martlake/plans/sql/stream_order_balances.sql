WITH {clean},
it AS (SELECT order_id, sum(CAST(price AS DECIMAL(18,2))) AS p, sum(CAST(freight_value AS DECIMAL(18,2))) AS f FROM items GROUP BY order_id),
pa AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid FROM payments GROUP BY order_id),
ids AS (SELECT order_id FROM it UNION SELECT order_id FROM pa)
SELECT ids.order_id, CAST(coalesce(it.p, 0) + coalesce(it.f, 0) AS DOUBLE) AS due, CAST(coalesce(pa.paid, 0) AS DOUBLE) AS paid,
       CAST(coalesce(pa.paid, 0) - coalesce(it.p, 0) - coalesce(it.f, 0) AS DOUBLE) AS balance
FROM ids LEFT JOIN it ON it.order_id = ids.order_id LEFT JOIN pa ON pa.order_id = ids.order_id
