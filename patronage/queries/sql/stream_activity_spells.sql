WITH marked AS (
    SELECT
        customer_unique_id, order_purchase_timestamp AS time, payment_value,
        lag(time) OVER (PARTITION BY customer_unique_id ORDER BY time) AS previous,
        time >= previous + INTERVAL 90 DAYS AS opens
    FROM fact
    WHERE customer_unique_id IS NOT NULL AND order_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_unique_id ORDER BY time) AS spell
    FROM marked
)
SELECT
    customer_unique_id,
    min(time) AS first_purchase,
    max(time) AS last_purchase,
    count(*) AS orders,
    sum(payment_value)::DOUBLE AS revenue,
    (SELECT max(order_purchase_timestamp) FROM fact) >= max(time) + INTERVAL 90 DAYS AS lapsed
FROM numbered
GROUP BY customer_unique_id, spell
