SELECT check_name, key_value, count(*) AS row_count
FROM (
    SELECT 'order_without_customer', customer_id
    FROM order_text ANTI JOIN customer_text USING (customer_id)
    UNION ALL
    SELECT 'customer_without_order', customer_id
    FROM customer_text ANTI JOIN order_text USING (customer_id)
    UNION ALL
    SELECT 'order_without_payment', order_id FROM order_text ANTI JOIN payment_text USING (order_id)
    UNION ALL
    SELECT 'payment_without_order', order_id FROM payment_text ANTI JOIN order_text USING (order_id)
    UNION ALL
    SELECT 'order_without_item', order_id FROM order_text ANTI JOIN item_text USING (order_id)
    UNION ALL
    SELECT 'item_without_order', order_id FROM item_text ANTI JOIN order_text USING (order_id)
) AS orphans(check_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
