WITH {clean},
g AS (SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
             date_diff('microsecond', order_delivered_customer_date, order_estimated_delivery_date) / 86400000000.0 AS gap
      FROM orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)
SELECT month, count(*) AS n_delivered, avg(gap) AS avg_gap_days, count(*) FILTER (WHERE gap < 0) AS n_late
FROM g GROUP BY month
