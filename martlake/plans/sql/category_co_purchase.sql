WITH {clean},
oc AS (SELECT DISTINCT i.order_id, p.product_category_name AS cat
       FROM items i JOIN products p ON p.product_id = i.product_id WHERE p.product_category_name IS NOT NULL)
SELECT a.cat AS category_a, b.cat AS category_b, count(*) AS n_orders
FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.cat < b.cat
GROUP BY 1, 2
