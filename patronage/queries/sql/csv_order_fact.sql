SELECT
    order_id, customer_id, order_purchase_timestamp,
    payment_value::DOUBLE AS payment_value,
    customer_unique_id, customer_state,
    total_price::DOUBLE AS total_price,
    total_freight::DOUBLE AS total_freight
FROM file_fact
