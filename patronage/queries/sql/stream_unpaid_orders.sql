SELECT order_id, delivered_load_date, delivered_load_date + 7 AS due_date, first_payment_date
FROM (
    SELECT order_id, min(load_date) AS delivered_load_date
    FROM order_text WHERE order_status = 'delivered' AND order_id IS NOT NULL GROUP BY order_id
)
LEFT JOIN (
    SELECT order_id, min(load_date) AS first_payment_date FROM payment_text GROUP BY order_id
) USING (order_id)
WHERE (first_payment_date IS NULL OR first_payment_date > due_date)
    AND due_date < greatest(
        (SELECT max(load_date) FROM raw_orders), (SELECT max(load_date) FROM raw_payments)
    )
