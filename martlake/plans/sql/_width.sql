-- Estimated stored width of each gold row.
widths AS (
  SELECT coalesce(strlen(order_id), 0) + coalesce(strlen(order_status), 0)
       + CASE WHEN order_purchase_timestamp IS NULL THEN 0 ELSE 8 END + CASE WHEN order_approved_at IS NULL THEN 0 ELSE 8 END
       + CASE WHEN order_delivered_carrier_date IS NULL THEN 0 ELSE 8 END + CASE WHEN order_delivered_customer_date IS NULL THEN 0 ELSE 8 END
       + CASE WHEN order_estimated_delivery_date IS NULL THEN 0 ELSE 8 END + coalesce(strlen(payment_type), 0)
       + CASE WHEN payment_value IS NULL THEN 0 ELSE 8 END + coalesce(strlen(customer_unique_id), 0)
       + coalesce(strlen(customer_city), 0) + CASE WHEN order_item_id IS NULL THEN 0 ELSE 8 END
       + coalesce(strlen(product_category_name), 0) + CASE WHEN shipping_limit_date IS NULL THEN 0 ELSE 8 END
       + CASE WHEN price IS NULL THEN 0 ELSE 8 END + CASE WHEN freight_value IS NULL THEN 0 ELSE 8 END AS width
  FROM gold)
