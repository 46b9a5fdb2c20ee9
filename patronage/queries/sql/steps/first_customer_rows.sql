SELECT * FROM typed_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingest_seq) = 1
