WITH {clean}
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, count(DISTINCT i.order_id) AS n_orders,
       count(*) AS n_items, CAST(sum(CAST(i.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(i.freight_value AS DECIMAL(18,2))) AS DOUBLE) AS freight
FROM items i JOIN orders o ON o.order_id = i.order_id GROUP BY 1
