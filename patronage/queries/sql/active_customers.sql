SELECT DISTINCT filter_id, customer_unique_id
FROM sliced_orders
WHERE customer_unique_id IS NOT NULL
