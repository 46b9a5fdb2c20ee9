-- The order fact with exact money, and the date, month and state label that reports group by.
SELECT
    o.ingest_seq, o.order_id, o.customer_id, o.order_purchase_timestamp, p.payment_value,
    c.customer_unique_id, c.customer_state,
    coalesce(i.total_price, 0) AS total_price,
    coalesce(i.total_freight, 0) AS total_freight,
    o.order_purchase_timestamp::DATE AS order_date,
    date_trunc('month', o.order_purchase_timestamp)::DATE AS order_month,
    coalesce(c.customer_state, 'nan') AS state_label
FROM typed_orders o
JOIN paid_per_order p ON p.order_id = o.order_id
LEFT JOIN billed_per_order i ON i.order_id = o.order_id
LEFT JOIN first_customer_rows c ON c.customer_id IS NOT DISTINCT FROM o.customer_id
WHERE o.order_status = 'delivered'
