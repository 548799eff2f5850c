SELECT product_id,
       min(regexp_replace(regexp_replace(lower(nfc_normalize(product_category_name)), '\s+', ' ', 'g'), '^ | $', '', 'g')) AS product_category_name
FROM products GROUP BY product_id
