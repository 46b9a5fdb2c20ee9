WITH first_rows AS (
    (SELECT 'raw_customers' AS table_name, row_number() OVER (ORDER BY ingest_seq) AS row_no,
        to_json(t) AS cells FROM customer_text t QUALIFY row_no <= 5)
    UNION ALL
    (SELECT 'raw_orders', row_number() OVER (ORDER BY ingest_seq) AS n, to_json(t)
        FROM typed_orders t QUALIFY n <= 5)
    UNION ALL
    (SELECT 'raw_payments', row_number() OVER (ORDER BY load_date, t) AS n, to_json(t)
        FROM typed_payments t QUALIFY n <= 5)
    UNION ALL
    (SELECT 'raw_order_items', row_number() OVER (ORDER BY load_date, t) AS n, to_json(t)
        FROM typed_items t QUALIFY n <= 5)
    UNION ALL
    (SELECT 'customers_clean', row_number() OVER (ORDER BY t) AS n, to_json(t)
        FROM (SELECT customer_id, customer_unique_id, customer_state FROM first_customer_rows) t
        QUALIFY n <= 5)
    UNION ALL
    (SELECT 'payments_agg', row_number() OVER (ORDER BY t) AS n, to_json(t)
        FROM paid_per_order t QUALIFY n <= 5)
    UNION ALL
    (SELECT 'items_agg', row_number() OVER (ORDER BY t) AS n, to_json(t)
        FROM billed_per_order t QUALIFY n <= 5)
    UNION ALL
    (SELECT 'orders_rfm', row_number() OVER (ORDER BY t) AS n, to_json(t)
        FROM (SELECT * EXCLUDE (ingest_seq) FROM published_fact) t QUALIFY n <= 5)
    UNION ALL
    (SELECT 'rfm', row_number() OVER (ORDER BY t) AS n, to_json(t) FROM scored t QUALIFY n <= 5)
), cells AS (
    SELECT
        table_name, row_no, column_name, cells ->> column_name AS cell,
        regexp_matches(column_name, '_(timestamp|at|date)$') AS is_time,
        regexp_matches(
            column_name,
            '(seq|sequential|installments|number|value|price|freight|ency|monetary|^._score)$'
        ) AS is_number
    FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM first_rows)
)
SELECT
    table_name, row_no::INTEGER AS row_no, column_name,
    if(is_time OR is_number, NULL, cell) AS text_value,
    if(is_number, cell, NULL)::DOUBLE AS number_value,
    if(is_time, cell, NULL)::TIMESTAMP AS time_value
FROM cells
