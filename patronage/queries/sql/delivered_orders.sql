SELECT ingest_seq, order_id, customer_id, order_purchase_timestamp
FROM typed_orders
WHERE order_status = 'delivered'
