SELECT
    CASE WHEN NOT list_contains(missing, COLUMNS('_(id|type|value)$'))
        THEN COLUMNS('_(id|type|value)$') END,
    payment_sequential, payment_installments, load_date
FROM reading_rules, raw_payments
