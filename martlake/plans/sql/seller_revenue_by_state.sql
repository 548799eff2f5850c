WITH {clean},
sums AS (
  SELECT i.seller_id, c.customer_state, count(*) AS n_items, coalesce(sum(CAST(i.price AS DECIMAL(18,2))), 0) AS revenue
  FROM items i LEFT JOIN orders o ON o.order_id = i.order_id LEFT JOIN customers c ON c.customer_id = o.customer_id
  WHERE i.seller_id IS NOT NULL GROUP BY ALL)
SELECT seller_id, customer_state, n_items, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY seller_id) AS DOUBLE), 0) AS revenue_share
FROM sums
