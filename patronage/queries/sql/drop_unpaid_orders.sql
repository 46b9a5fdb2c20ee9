SELECT ingest_seq, order_id, customer_id, order_purchase_timestamp, payment_value
FROM published_fact
