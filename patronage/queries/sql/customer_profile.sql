WITH habits AS (
    SELECT customer_unique_id, payment_type
    FROM person_payments
    GROUP BY customer_unique_id, payment_type
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_unique_id ORDER BY count(*) DESC, payment_type
    )
)
SELECT
    customer_unique_id, segment,
    count(*) AS orders,
    sum(payment_value)::DOUBLE / count(*) AS avg_order_value,
    sum(total_price)::DOUBLE AS total_price,
    sum(total_freight)::DOUBLE AS total_freight,
    min(order_purchase_timestamp) AS first_purchase,
    max(order_purchase_timestamp) AS last_purchase,
    count(DISTINCT customer_id) AS customer_records,
    count(DISTINCT customer_state) AS state_count,
    first(customer_state ORDER BY order_purchase_timestamp DESC, customer_state)
        FILTER (order_date IS NOT NULL AND customer_state IS NOT NULL) AS latest_state,
    payment_type AS main_payment_type
FROM fact
JOIN scored USING (customer_unique_id)
LEFT JOIN habits USING (customer_unique_id)
GROUP BY ALL
