SELECT CAST(order_purchase_timestamp AS DATE) AS day, count(DISTINCT order_id) AS n_orders FROM shop_orders GROUP BY 1
