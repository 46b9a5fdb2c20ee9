SELECT order_id, total_price::DOUBLE AS total_price, total_freight::DOUBLE AS total_freight
FROM billed_per_order
