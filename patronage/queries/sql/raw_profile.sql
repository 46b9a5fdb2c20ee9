WITH stacked AS (
    SELECT 'raw_customers' AS table_name, column_name, text
    FROM (SELECT * EXCLUDE (ingest_seq, load_date) FROM customer_text)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_orders', column_name, text
    FROM (SELECT * EXCLUDE (ingest_seq, load_date) FROM order_text)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_payments', column_name, text
    FROM (SELECT COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM payment_text)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_order_items', column_name, text
    FROM (SELECT COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM item_text)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), parsed AS (
    SELECT
        stacked.*,
        CASE
            WHEN regexp_matches(column_name, '_(timestamp|at|date)$')
                THEN try_cast(regexp_extract(text, a_time, 1) AS TIMESTAMP)::VARCHAR
            WHEN column_name IN ('payment_value', 'price', 'freight_value')
                THEN try_cast(regexp_extract(text, an_amount, 1) AS DECIMAL(18, 4))::VARCHAR
            ELSE text
        END AS value
    FROM stacked, reading_rules
)
SELECT
    table_name, column_name,
    count(parsed.table_name) AS row_count,
    row_count - count(text) AS missing_count,
    count(text) - count(value) AS unreadable_count,
    count(DISTINCT value) AS distinct_count
FROM information_schema.columns
LEFT JOIN parsed USING (table_name, column_name)
WHERE table_name IN ('raw_customers', 'raw_orders', 'raw_payments', 'raw_order_items')
    AND column_name NOT IN ('ingest_seq', 'load_date')
GROUP BY table_name, column_name
