SELECT order_id, coalesce(sum(payment_value), 0) AS payment_value
FROM typed_payments
WHERE order_id IS NOT NULL
GROUP BY order_id
