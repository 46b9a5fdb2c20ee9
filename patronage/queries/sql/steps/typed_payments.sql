SELECT
    order_id, payment_sequential, payment_type, payment_installments,
    try_cast(regexp_extract(payment_value, an_amount, 1) AS DECIMAL(18, 4)) AS payment_value,
    load_date
FROM payment_text, reading_rules
