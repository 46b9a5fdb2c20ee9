-- All payment rows of each person's distinct orders that name a payment type.
SELECT customer_unique_id, payment_type, payment_value
FROM (SELECT DISTINCT customer_unique_id, order_id FROM fact)
JOIN typed_payments USING (order_id)
WHERE payment_type IS NOT NULL
