WITH {clean},
pm AS (SELECT DISTINCT c.customer_unique_id AS person, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
       FROM orders o JOIN customers c ON c.customer_id = o.customer_id),
tagged AS (SELECT person, month, min(month) OVER (PARTITION BY person) AS cohort FROM pm),
counts AS (SELECT cohort, CAST(date_diff('month', cohort, month) AS BIGINT) AS month_offset, count(*) AS n_people
           FROM tagged GROUP BY 1, 2)
SELECT cohort, month_offset, n_people,
       max(CASE WHEN month_offset = 0 THEN n_people END) OVER (PARTITION BY cohort) AS cohort_size
FROM counts
