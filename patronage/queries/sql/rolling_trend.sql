SELECT
    order_date, orders, revenue::DOUBLE AS revenue,
    (sum(revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING))::DOUBLE AS revenue_7d,
    (sum(revenue) OVER (ORDER BY order_date ROWS 27 PRECEDING))::DOUBLE AS revenue_28d,
    (
        SELECT count(DISTINCT customer_unique_id) FROM fact
        WHERE fact.order_date BETWEEN days.order_date - 27 AND days.order_date
    ) AS active_people_28d
FROM daily_series days
