SELECT
    ingest_seq, order_id, customer_id, order_status,
    try_cast(regexp_extract(COLUMNS('^order_.*_(timestamp|at|date)$'), a_time, 1) AS TIMESTAMP),
    load_date
FROM order_text, reading_rules
