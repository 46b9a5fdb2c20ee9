SELECT filter_id, published.* EXCLUDE (ingest_seq), order_date
FROM sliced_orders
JOIN published_fact published USING (ingest_seq)
