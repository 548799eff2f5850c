SELECT i.order_id, i.order_item_id, i.product_id, i.shipping_limit_date, i.price, i.freight_value, o.customer_id,
       o.order_status, o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
       o.order_delivered_customer_date, o.order_estimated_delivery_date
FROM order_items i LEFT JOIN shop_orders o ON o.order_id = i.order_id
