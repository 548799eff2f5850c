WITH {clean}
SELECT * FROM orders
