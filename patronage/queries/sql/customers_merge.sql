SELECT
    customer_id, customer_unique_id, customer_state, ingest_seq,
    count(*) OVER record AS rows_seen,
    max(load_date) OVER record AS last_load_date
FROM typed_customers
WINDOW record AS (PARTITION BY customer_id)
QUALIFY ingest_seq = min(ingest_seq) OVER record
