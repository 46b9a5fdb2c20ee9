SELECT
    file_id, line_no,
    texts[place['order_id']] AS order_id,
    texts[place['payment_type']] AS payment_type,
    amounts[place['payment_value']]::DOUBLE AS payment_value
FROM file_values
WHERE feed = 'payments'
