SELECT
    order_id,
    coalesce(sum(payment_value), 0)::DOUBLE AS payment_value,
    count(*) AS payment_rows,
    max(load_date) AS last_load_date
FROM typed_payments
WHERE order_id IS NOT NULL
GROUP BY order_id
