SELECT
    cohort_month,
    date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
    cohort_size,
    count(*) AS active_people,
    count(*) / cohort_size AS retention,
    sum(revenue)::DOUBLE AS revenue,
    (sum(sum(revenue)) OVER (PARTITION BY cohort_month ORDER BY order_month))::DOUBLE / cohort_size
        AS cumulative_value
FROM person_months
JOIN (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size
    FROM person_months GROUP BY cohort_month
) USING (cohort_month)
GROUP BY cohort_month, order_month, cohort_size
