SELECT
    ingest_seq, customer_id,
    CASE WHEN NOT list_contains(missing, stripped) THEN stripped END AS customer_unique_id,
    customer_state, load_date
FROM (
    SELECT *, regexp_replace(customer_unique_id, padding, '', 'g') AS stripped
    FROM customer_text, reading_rules
)
