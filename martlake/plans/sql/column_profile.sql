SELECT 'order_items' AS table_name, column_name, n_rows, n_null, n_distinct FROM (
  SELECT unnest(['order_id','order_item_id','product_id','seller_id','shipping_limit_date','price','freight_value','landed_at']) AS column_name,
         count(*) AS n_rows,
         unnest([count(*) - count(order_id), count(*) - count(order_item_id), count(*) - count(product_id), count(*) - count(seller_id),
                 count(*) - count(shipping_limit_date), count(*) - count(price), count(*) - count(freight_value), count(*) - count(landed_at)]) AS n_null,
         unnest([count(DISTINCT order_id), count(DISTINCT order_item_id), count(DISTINCT product_id), count(DISTINCT seller_id),
                 count(DISTINCT shipping_limit_date), count(DISTINCT price), count(DISTINCT freight_value), count(DISTINCT landed_at)]) AS n_distinct
  FROM order_items)
UNION ALL
SELECT 'shop_orders', column_name, n_rows, n_null, n_distinct FROM (
  SELECT unnest(['order_id','customer_id','order_status','order_purchase_timestamp','order_approved_at','order_delivered_carrier_date',
                 'order_delivered_customer_date','order_estimated_delivery_date','landed_at']) AS column_name,
         count(*) AS n_rows,
         unnest([count(*) - count(order_id), count(*) - count(customer_id), count(*) - count(order_status), count(*) - count(order_purchase_timestamp),
                 count(*) - count(order_approved_at), count(*) - count(order_delivered_carrier_date), count(*) - count(order_delivered_customer_date),
                 count(*) - count(order_estimated_delivery_date), count(*) - count(landed_at)]) AS n_null,
         unnest([count(DISTINCT order_id), count(DISTINCT customer_id), count(DISTINCT order_status), count(DISTINCT order_purchase_timestamp),
                 count(DISTINCT order_approved_at), count(DISTINCT order_delivered_carrier_date), count(DISTINCT order_delivered_customer_date),
                 count(DISTINCT order_estimated_delivery_date), count(DISTINCT landed_at)]) AS n_distinct
  FROM shop_orders)
UNION ALL
SELECT 'order_payments', column_name, n_rows, n_null, n_distinct FROM (
  SELECT unnest(['order_id','payment_sequential','payment_type','payment_installments','payment_value','landed_at']) AS column_name,
         count(*) AS n_rows,
         unnest([count(*) - count(order_id), count(*) - count(payment_sequential), count(*) - count(payment_type),
                 count(*) - count(payment_installments), count(*) - count(payment_value), count(*) - count(landed_at)]) AS n_null,
         unnest([count(DISTINCT order_id), count(DISTINCT payment_sequential), count(DISTINCT payment_type),
                 count(DISTINCT payment_installments), count(DISTINCT payment_value), count(DISTINCT landed_at)]) AS n_distinct
  FROM order_payments)
UNION ALL
SELECT 'customers', column_name, n_rows, n_null, n_distinct FROM (
  SELECT unnest(['customer_id','customer_unique_id','customer_zip_code_prefix','customer_city','customer_state']) AS column_name,
         count(*) AS n_rows,
         unnest([count(*) - count(customer_id), count(*) - count(customer_unique_id), count(*) - count(customer_zip_code_prefix),
                 count(*) - count(customer_city), count(*) - count(customer_state)]) AS n_null,
         unnest([count(DISTINCT customer_id), count(DISTINCT customer_unique_id), count(DISTINCT customer_zip_code_prefix),
                 count(DISTINCT customer_city), count(DISTINCT customer_state)]) AS n_distinct
  FROM customers)
UNION ALL
SELECT 'products', column_name, n_rows, n_null, n_distinct FROM (
  SELECT unnest(['product_id','product_category_name','product_weight_g','product_photos_qty']) AS column_name,
         count(*) AS n_rows,
         unnest([count(*) - count(product_id), count(*) - count(product_category_name), count(*) - count(product_weight_g),
                 count(*) - count(product_photos_qty)]) AS n_null,
         unnest([count(DISTINCT product_id), count(DISTINCT product_category_name), count(DISTINCT product_weight_g),
                 count(DISTINCT product_photos_qty)]) AS n_distinct
  FROM products)
