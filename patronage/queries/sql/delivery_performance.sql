WITH shipments AS (
    SELECT
        coalesce(customer_state, 'nan') AS customer_state,
        date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
        CASE WHEN order_delivered_customer_date >= order_purchase_timestamp
            THEN date_sub('day', order_purchase_timestamp, order_delivered_customer_date)
        END AS days,
        order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS overdue
    FROM typed_orders o
    LEFT JOIN first_customer_rows c ON c.customer_id IS NOT DISTINCT FROM o.customer_id
    WHERE order_status IN ('delivered', 'shipped', 'invoiced')
        AND order_purchase_timestamp IS NOT NULL
)
SELECT
    customer_state, order_month,
    count(*) AS order_rows,
    count(days) AS arrived,
    count(days) FILTER (overdue) AS late,
    sum(days) / count(days) AS mean_days,
    -- Between whole days this percentile is a whole number of tenths.
    round(quantile_cont(days, 0.9), 1) AS p90_days
FROM shipments
GROUP BY ALL
