WITH {clean},
l AS (SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
             CAST(floor(date_diff('microsecond', order_purchase_timestamp, order_approved_at) / 1000000) AS BIGINT) AS lag
      FROM orders WHERE order_approved_at IS NOT NULL)
SELECT month, count(*) AS n_orders,
       CAST(quantile_disc(lag, 0.5) AS BIGINT) AS p50_seconds, CAST(quantile_disc(lag, 0.9) AS BIGINT) AS p90_seconds
FROM l GROUP BY month
