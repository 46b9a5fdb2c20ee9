SELECT
    state_label AS customer_state,
    (row_number() OVER (
        PARTITION BY state_label ORDER BY sum(payment_value) DESC, customer_unique_id
    ))::INTEGER AS spend_rank,
    customer_unique_id, segment,
    count(*) AS orders,
    sum(payment_value)::DOUBLE AS revenue
FROM fact
JOIN scored USING (customer_unique_id)
GROUP BY state_label, customer_unique_id, segment
QUALIFY spend_rank <= 25
