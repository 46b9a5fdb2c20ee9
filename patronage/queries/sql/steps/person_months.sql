SELECT
    customer_unique_id, order_month, sum(payment_value) AS revenue,
    min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
FROM fact
WHERE customer_unique_id IS NOT NULL AND order_month IS NOT NULL
GROUP BY customer_unique_id, order_month
