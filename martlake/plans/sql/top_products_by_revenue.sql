WITH {clean},
p AS (SELECT product_id, sum(CAST(price AS DECIMAL(18,2))) AS revenue, count(*) AS n_items
      FROM items WHERE product_id IS NOT NULL GROUP BY product_id),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS rank FROM p)
SELECT CAST(rank AS BIGINT) AS rank, product_id, CAST(revenue AS DOUBLE) AS revenue, n_items FROM r WHERE rank <= 20
