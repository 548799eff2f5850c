WITH {clean},
pc AS (SELECT DISTINCT product_id, product_category_name FROM products WHERE product_category_name IS NOT NULL),
g AS (SELECT pc.product_category_name, count(*) AS n_items, sum(CAST(i.freight_value AS DECIMAL(18,2))) AS freight,
             sum(CAST(i.price AS DECIMAL(18,2))) AS goods
      FROM items i LEFT JOIN pc ON pc.product_id = i.product_id GROUP BY 1)
SELECT product_category_name, n_items, CAST(freight AS DOUBLE) AS freight, CAST(goods AS DOUBLE) AS goods,
       CASE WHEN coalesce(freight, 0) + coalesce(goods, 0) <> 0
            THEN CAST(freight AS DOUBLE) / CAST(coalesce(freight, 0) + coalesce(goods, 0) AS DOUBLE) END AS freight_share
FROM g
