SELECT * EXCLUDE (load_date) FROM typed_orders
WHERE order_status IN ('delivered', 'shipped', 'invoiced')
