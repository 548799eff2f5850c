WITH {clean},
b AS (SELECT order_id, count(*) AS n FROM items GROUP BY order_id)
SELECT n, count(*) AS n_orders FROM b GROUP BY n
