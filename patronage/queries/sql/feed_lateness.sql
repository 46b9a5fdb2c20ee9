-- Between whole days the percentiles are whole numbers of hundredths.
SELECT
    table_name,
    date_trunc('month', purchased)::DATE AS order_month,
    count(*) AS row_count,
    quantile_cont(load_date - purchased, 0.5) AS median_days,
    round(quantile_cont(load_date - purchased, 0.99), 2) AS p99_days,
    max(load_date - purchased)::DOUBLE AS max_days
FROM (
    SELECT 'raw_orders' AS table_name, order_id, load_date FROM order_text
    UNION ALL SELECT 'raw_payments', order_id, load_date FROM payment_text
    UNION ALL SELECT 'raw_order_items', order_id, load_date FROM item_text
)
JOIN (
    SELECT order_id, min(order_purchase_timestamp)::DATE AS purchased
    FROM typed_orders GROUP BY order_id
) USING (order_id)
WHERE purchased IS NOT NULL
GROUP BY ALL
