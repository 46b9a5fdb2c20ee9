SELECT
    order_id, line_number, product_id, seller_id,
    try_cast(regexp_extract(price, an_amount, 1) AS DECIMAL(18, 4)) AS price,
    try_cast(regexp_extract(freight_value, an_amount, 1) AS DECIMAL(18, 4)) AS freight_value,
    load_date
FROM item_text, reading_rules
