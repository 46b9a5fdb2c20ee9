SELECT
    ingest_seq,
    CASE WHEN NOT list_contains(missing, COLUMNS('^order_|_id$')) THEN COLUMNS('^order_|_id$') END,
    load_date
FROM reading_rules, raw_orders
