-- The fact as a refresh would have built it 30 days before the last load of orders.
WITH cutoff AS (SELECT max(load_date) - 30 FROM raw_orders)
SELECT c.customer_unique_id, o.order_purchase_timestamp, p.payment_value
FROM typed_orders o
JOIN (
    SELECT order_id, coalesce(sum(payment_value), 0) AS payment_value
    FROM typed_payments WHERE load_date <= (FROM cutoff) GROUP BY order_id
) p ON p.order_id = o.order_id
LEFT JOIN (
    SELECT * FROM typed_customers WHERE load_date <= (FROM cutoff)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingest_seq) = 1
) c ON c.customer_id IS NOT DISTINCT FROM o.customer_id
WHERE o.order_status = 'delivered' AND o.load_date <= (FROM cutoff)
