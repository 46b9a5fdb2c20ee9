SELECT * REPLACE (payment_value::DOUBLE AS payment_value) FROM typed_payments
