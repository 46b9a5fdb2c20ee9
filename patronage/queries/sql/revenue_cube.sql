SELECT
    order_month, state_label AS customer_state, label AS segment,
    count(*) AS orders,
    sum(payment_value)::DOUBLE AS revenue,
    count(DISTINCT customer_unique_id) AS people
FROM (
    SELECT fact.*, coalesce(segment, 'none') AS label
    FROM fact LEFT JOIN scored USING (customer_unique_id)
    WHERE order_date IS NOT NULL
)
GROUP BY CUBE (order_month, state_label, label)
HAVING count(*) > 0
