WITH {gold}
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*) AS n_rows FROM gold GROUP BY 1
