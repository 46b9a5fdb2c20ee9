SELECT order_id, payment_value::DOUBLE AS payment_value FROM paid_per_order
