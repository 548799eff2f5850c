SELECT 'order_items' AS table_name, count(*) AS n_rows, 8::BIGINT AS n_columns FROM order_items
UNION ALL SELECT 'shop_orders', count(*), 9 FROM shop_orders
UNION ALL SELECT 'products', count(*), 4 FROM products
UNION ALL SELECT 'customers', count(*), 5 FROM customers
UNION ALL SELECT 'order_payments', count(*), 6 FROM order_payments
