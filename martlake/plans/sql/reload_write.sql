SELECT 'append' AS mode, 2 * count(*) AS n_rows FROM order_payments
UNION ALL SELECT 'overwrite', count(*) FROM order_payments
