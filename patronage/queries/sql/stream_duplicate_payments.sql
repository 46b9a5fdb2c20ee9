SELECT
    order_id, payment_sequential, payment_type, payment_installments,
    payment_value::DOUBLE AS payment_value,
    count(*) AS copies,
    min(load_date) AS first_load_date,
    max(load_date) AS last_load_date
FROM typed_payments
WHERE order_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
