WITH {gold}
SELECT product_category_name, count(*) AS n_items, CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM (SELECT DISTINCT order_id, order_item_id, product_category_name, price FROM gold) t
GROUP BY product_category_name
