WITH {clean},
d AS (SELECT CAST(o.order_purchase_timestamp AS DATE) AS day, sum(CAST(i.price AS DECIMAL(18,2))) AS revenue
      FROM items i JOIN orders o ON o.order_id = i.order_id GROUP BY 1)
SELECT day, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(coalesce(revenue, 0)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_revenue
FROM d
