WITH {clean},
s AS (SELECT seller_id, sum(CAST(price AS DECIMAL(18,2))) AS revenue FROM items WHERE seller_id IS NOT NULL GROUP BY seller_id),
r AS (SELECT seller_id, revenue, row_number() OVER (ORDER BY revenue DESC NULLS LAST, seller_id) AS rank FROM s)
SELECT seller_id, CAST(rank AS BIGINT) AS rank, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(coalesce(revenue, 0)) OVER (ORDER BY rank) AS DOUBLE) / CAST((SELECT sum(revenue) FROM s) AS DOUBLE) AS cumulative_share
FROM r
