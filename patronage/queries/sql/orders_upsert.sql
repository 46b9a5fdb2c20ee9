SELECT
    * EXCLUDE (ingest_seq, load_date), ingest_seq,
    count(*) OVER same_order AS versions,
    min(load_date) OVER same_order AS first_load_date
FROM typed_orders
WHERE order_id IS NOT NULL
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY ingest_seq = max(ingest_seq) OVER same_order
