SELECT
    ingest_seq, order_id, customer_id, order_purchase_timestamp,
    payment_value::DOUBLE AS payment_value
FROM typed_orders
LEFT JOIN paid_per_order USING (order_id)
WHERE order_status = 'delivered'
ORDER BY ingest_seq
LIMIT 5
