SELECT
    file_id, line_no,
    texts[place['order_id']] AS order_id,
    texts[place['customer_id']] AS customer_id,
    texts[place['order_status']] AS order_status,
    times[place['order_purchase_timestamp']] AS order_purchase_timestamp,
    times[place['order_approved_at']] AS order_approved_at,
    times[place['order_delivered_carrier_date']] AS order_delivered_carrier_date,
    times[place['order_delivered_customer_date']] AS order_delivered_customer_date,
    times[place['order_estimated_delivery_date']] AS order_estimated_delivery_date
FROM file_values
WHERE feed = 'orders'
