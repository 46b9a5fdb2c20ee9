WITH months AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE
        AS order_month
    FROM person_months
), month_before AS (
    SELECT
        customer_unique_id,
        (order_month + INTERVAL 1 MONTH)::DATE AS order_month,
        true AS was_active
    FROM person_months
), standings AS (
    SELECT
        order_month, revenue,
        CASE
            WHEN revenue IS NULL THEN 'lapsed'
            WHEN was_active THEN 'retained'
            WHEN cohort_month = order_month THEN 'new'
            ELSE 'reactivated'
        END AS standing
    FROM person_months FULL JOIN month_before USING (customer_unique_id, order_month)
)
SELECT
    order_month,
    count(*) FILTER (standing = 'new') AS new_people,
    count(*) FILTER (standing = 'retained') AS retained_people,
    count(*) FILTER (standing = 'reactivated') AS reactivated_people,
    count(*) FILTER (standing = 'lapsed') AS lapsed_people,
    coalesce(sum(revenue) FILTER (standing = 'new'), 0)::DOUBLE AS new_revenue,
    coalesce(sum(revenue) FILTER (standing <> 'new'), 0)::DOUBLE AS returning_revenue
FROM months
LEFT JOIN standings USING (order_month)
GROUP BY order_month
