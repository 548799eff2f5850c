WITH {clean},
s AS (SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, i.seller_id,
             sum(CAST(i.price AS DECIMAL(18,2))) AS revenue
      FROM items i JOIN orders o ON o.order_id = i.order_id WHERE i.seller_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST, seller_id) AS rank FROM s)
SELECT month, CAST(rank AS BIGINT) AS rank, seller_id, CAST(revenue AS DOUBLE) AS revenue FROM r WHERE rank <= 5
