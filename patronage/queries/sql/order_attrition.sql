WITH judged AS (
    SELECT
        o.ingest_seq, p.payment_value,
        CASE
            WHEN order_status IN ('canceled', 'unavailable') THEN 'excluded_status'
            WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
            WHEN p.order_id IS NULL THEN 'no_payment'
            WHEN c.ingest_seq IS NULL THEN 'unknown_customer'
            WHEN customer_unique_id IS NULL THEN 'no_person'
            WHEN order_purchase_timestamp IS NULL THEN 'no_purchase_time'
            ELSE 'complete'
        END AS outcome
    FROM typed_orders o
    LEFT JOIN paid_per_order p ON p.order_id = o.order_id
    LEFT JOIN first_customer_rows c ON c.customer_id IS NOT DISTINCT FROM o.customer_id
)
SELECT
    outcome,
    count(ingest_seq) AS order_rows,
    coalesce(sum(payment_value), 0)::DOUBLE AS payment_value
FROM unnest([
    'excluded_status', 'not_delivered', 'no_payment', 'unknown_customer', 'no_person',
    'no_purchase_time', 'complete'
]) AS outcomes(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
