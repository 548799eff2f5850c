SELECT customer_city, regexp_replace(regexp_replace(lower(nfc_normalize(customer_city)), '\s+', ' ', 'g'), '^ | $', '', 'g') AS canonical_city,
       count(*) AS n_customers
FROM customers WHERE customer_city IS NOT NULL GROUP BY customer_city
