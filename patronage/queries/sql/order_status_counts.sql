SELECT order_status, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders
FROM order_text
GROUP BY order_status
