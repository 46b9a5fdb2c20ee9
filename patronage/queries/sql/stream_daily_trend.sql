SELECT
    order_date, state_label AS customer_state,
    count(*) AS orders,
    sum(payment_value)::DOUBLE AS revenue
FROM fact
WHERE order_date IS NOT NULL
GROUP BY ALL
