SELECT
    ingest_seq,
    CASE WHEN NOT list_contains(missing, COLUMNS('^customer_')) THEN COLUMNS('^customer_') END,
    load_date
FROM reading_rules, raw_customers
