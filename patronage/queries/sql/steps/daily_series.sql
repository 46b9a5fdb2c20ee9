-- Every day from the first purchase to the last, with or without orders.
SELECT order_date, count(order_id) AS orders, coalesce(sum(payment_value), 0) AS revenue
FROM (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        AS order_date
    FROM fact
)
LEFT JOIN fact USING (order_date)
GROUP BY order_date
