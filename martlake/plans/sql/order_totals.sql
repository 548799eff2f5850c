WITH {clean},
it AS (SELECT order_id, count(*) AS n_items, sum(CAST(price AS DECIMAL(18,2))) AS p, sum(CAST(freight_value AS DECIMAL(18,2))) AS f
       FROM items GROUP BY order_id),
pa AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid, count(*) AS n FROM payments GROUP BY order_id)
SELECT o.order_id, coalesce(it.n_items, 0) AS n_items, coalesce(CAST(it.p AS DOUBLE), 0.0) AS items_price,
       coalesce(CAST(it.f AS DOUBLE), 0.0) AS items_freight, coalesce(CAST(pa.paid AS DOUBLE), 0.0) AS paid,
       coalesce(pa.n, 0) AS n_payments
FROM orders o LEFT JOIN it ON it.order_id = o.order_id LEFT JOIN pa ON pa.order_id = o.order_id
