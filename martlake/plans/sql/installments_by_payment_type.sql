WITH {clean}
SELECT payment_type, count(*) AS n_payments, CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS total_value,
       avg(payment_installments) AS avg_installments
FROM payments GROUP BY payment_type
