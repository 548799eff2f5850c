WITH {clean},
sums AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, p.payment_type, count(*) AS n_payments,
         coalesce(sum(CAST(p.payment_value AS DECIMAL(18,2))), 0) AS paid
  FROM payments p JOIN orders o ON o.order_id = p.order_id GROUP BY ALL)
SELECT month, payment_type, n_payments, CAST(paid AS DOUBLE) AS paid,
       CAST(paid AS DOUBLE) / nullif(CAST(sum(paid) OVER (PARTITION BY month) AS DOUBLE), 0) AS paid_share
FROM sums
