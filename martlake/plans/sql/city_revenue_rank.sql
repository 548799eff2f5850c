WITH {clean},
r AS (SELECT c.customer_state,
             regexp_replace(regexp_replace(lower(nfc_normalize(c.customer_city)), '\s+', ' ', 'g'), '^ | $', '', 'g') AS city,
             sum(CAST(i.price AS DECIMAL(18,2))) AS revenue
      FROM items i JOIN orders o ON o.order_id = i.order_id JOIN customers c ON c.customer_id = o.customer_id
      WHERE c.customer_state IS NOT NULL AND c.customer_city IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY customer_state ORDER BY revenue DESC NULLS LAST, city) AS rank FROM r)
SELECT customer_state, CAST(rank AS BIGINT) AS rank, city, CAST(revenue AS DOUBLE) AS revenue FROM k WHERE rank <= 3
