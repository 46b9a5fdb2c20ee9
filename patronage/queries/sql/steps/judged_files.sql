SELECT
    file_id, feed, load_date, header, header_no,
    CASE feed
        WHEN 'customers' THEN ['customer_id', 'customer_unique_id', 'customer_state']
        WHEN 'orders' THEN ['order_id', 'customer_id', 'order_purchase_timestamp']
        WHEN 'payments' THEN ['order_id', 'payment_value']
        WHEN 'order_items' THEN if(list_contains(header, 'price'), ['order_id'], [])
    END AS required,
    list_sort([name FOR name IN required IF NOT list_contains(header, name)]) AS absent,
    CASE
        WHEN header IS NULL THEN 'empty'
        WHEN len(absent) = 0 THEN 'accepted'
        ELSE 'rejected'
    END AS status
FROM csv_exports
LEFT JOIN (
    SELECT file_id, arg_min(fields, line_no) AS header, min(line_no) AS header_no
    FROM file_lines GROUP BY file_id
) USING (file_id)
