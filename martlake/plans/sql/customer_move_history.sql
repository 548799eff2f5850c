WITH {clean},
placed AS (
  SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp AS bought, c.customer_state,
         regexp_replace(regexp_replace(lower(nfc_normalize(c.customer_city)), '\s+', ' ', 'g'), '^ | $', '', 'g') AS customer_city
  FROM orders o JOIN customers c ON c.customer_id = o.customer_id),
marked AS (
  SELECT *, row_number() OVER w = 1 OR customer_city IS DISTINCT FROM lag(customer_city) OVER w OR customer_state IS DISTINCT FROM lag(customer_state) OVER w AS moved
  FROM placed WINDOW w AS (PARTITION BY customer_unique_id ORDER BY bought, order_id)),
numbered AS (SELECT *, CAST(sum(CAST(moved AS INT)) OVER (PARTITION BY customer_unique_id ORDER BY bought, order_id) AS BIGINT) AS version FROM marked),
stays AS (
  SELECT customer_unique_id, version, any_value(customer_city) AS customer_city, any_value(customer_state) AS customer_state, min(bought) AS valid_from, count(*) AS n_orders
  FROM numbered GROUP BY 1, 2)
SELECT customer_unique_id, version, customer_city, customer_state, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY version) AS valid_to, n_orders
FROM stays
