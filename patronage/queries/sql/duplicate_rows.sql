SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS duplicate_rows
FROM (
    SELECT 'raw_customers', count(*), count(DISTINCT feed)
    FROM (SELECT * EXCLUDE (ingest_seq, load_date) FROM customer_text) feed
    UNION ALL
    SELECT 'raw_orders', count(*), count(DISTINCT feed)
    FROM (SELECT * EXCLUDE (ingest_seq, load_date) FROM order_text) feed
    UNION ALL
    SELECT 'raw_payments', count(*), count(DISTINCT feed)
    FROM (SELECT * EXCLUDE (load_date) FROM typed_payments) feed
    UNION ALL
    SELECT 'raw_order_items', count(*), count(DISTINCT feed)
    FROM (SELECT * EXCLUDE (load_date) FROM typed_items) feed
) AS counts(table_name, row_count, distinct_rows)
