WITH {gold}
SELECT customer_city, count(*) AS n_delivered,
       count(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 END) AS n_late
FROM (SELECT DISTINCT order_id, customer_city, order_delivered_customer_date, order_estimated_delivery_date
      FROM gold WHERE order_status = 'delivered') t
GROUP BY customer_city
