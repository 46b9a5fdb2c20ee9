WITH delivered AS (
    SELECT order_id, customer_id, order_purchase_timestamp
    FROM typed_orders WHERE order_status = 'delivered'
), with_payments AS (
    SELECT * FROM delivered LEFT JOIN paid_per_order USING (order_id)
), paid AS (
    SELECT * FROM with_payments WHERE payment_value IS NOT NULL
), with_customers AS (
    SELECT paid.*, customer_unique_id, customer_state
    FROM paid LEFT JOIN first_customer_rows c ON c.customer_id IS NOT DISTINCT FROM paid.customer_id
), with_items AS (
    SELECT * FROM with_customers LEFT JOIN billed_per_order USING (order_id)
), counts AS (
    SELECT 'delivered' AS stage, count(*) AS row_count, count(COLUMNS(*)) FROM delivered
    UNION ALL BY NAME
    SELECT 'payments_agg' AS stage, count(*) AS row_count, count(COLUMNS(*)) FROM paid_per_order
    UNION ALL BY NAME
    SELECT 'with_payments' AS stage, count(*) AS row_count, count(COLUMNS(*)) FROM with_payments
    UNION ALL BY NAME
    SELECT 'paid' AS stage, count(*) AS row_count, count(COLUMNS(*)) FROM paid
    UNION ALL BY NAME
    SELECT 'with_customers' AS stage, count(*) AS row_count, count(COLUMNS(*)) FROM with_customers
    UNION ALL BY NAME
    SELECT 'with_items' AS stage, count(*) AS row_count, count(COLUMNS(*)) FROM with_items
)
SELECT
    stage, column_name,
    CASE
        WHEN column_name = 'order_purchase_timestamp' THEN 'timestamp_ntz'
        WHEN column_name IN ('payment_value', 'total_price', 'total_freight') THEN 'decimal(28,4)'
        ELSE 'string'
    END AS data_type,
    row_count, row_count - non_null_count AS null_count, non_null_count
FROM counts
UNPIVOT (non_null_count FOR column_name IN (COLUMNS(* EXCLUDE (stage, row_count))))
