SELECT
    file_id, line_no,
    texts[place['order_id']] AS order_id,
    texts[place['product_id']] AS product_id,
    texts[place['seller_id']] AS seller_id,
    amounts[place['price']]::DOUBLE AS price,
    amounts[place['freight_value']]::DOUBLE AS freight_value
FROM file_values
WHERE feed = 'order_items'
