WITH {gold},
g AS (SELECT order_id, count(*) AS gold_rows FROM gold GROUP BY order_id),
pr AS (SELECT product_id, count(*) AS r FROM products GROUP BY product_id),
py AS (SELECT order_id, count(*) AS p FROM order_payments GROUP BY order_id),
oc AS (SELECT o.order_id, sum(greatest(1, coalesce(cc.c, 0))) AS oc FROM shop_orders o
       LEFT JOIN (SELECT customer_id, count(*) AS c FROM customers GROUP BY customer_id) cc ON cc.customer_id = o.customer_id
       GROUP BY o.order_id),
e AS (SELECT i.order_id, count(*) AS item_rows,
             sum(greatest(1, coalesce(pr.r, 0)) * greatest(1, coalesce(py.p, 0)) * coalesce(oc.oc, 1)) AS expected_rows
      FROM order_items i LEFT JOIN pr ON pr.product_id = i.product_id LEFT JOIN py ON py.order_id = i.order_id
      LEFT JOIN oc ON oc.order_id = i.order_id GROUP BY i.order_id)
SELECT e.order_id, e.item_rows, CAST(e.expected_rows AS BIGINT) AS expected_rows, coalesce(g.gold_rows, 0) AS gold_rows,
       coalesce(g.gold_rows, 0) = e.expected_rows AS ok
FROM e LEFT JOIN g ON g.order_id = e.order_id
