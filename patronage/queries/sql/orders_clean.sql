SELECT * EXCLUDE (load_date) FROM typed_orders
WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable')
