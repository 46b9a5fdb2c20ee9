SELECT
    file_id, line_no,
    texts[place['customer_id']] AS customer_id,
    texts[place['customer_unique_id']] AS customer_unique_id,
    texts[place['customer_zip_code_prefix']] AS customer_zip_code_prefix,
    texts[place['customer_city']] AS customer_city,
    texts[place['customer_state']] AS customer_state
FROM file_values
WHERE feed = 'customers'
