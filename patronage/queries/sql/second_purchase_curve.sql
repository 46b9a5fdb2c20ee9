WITH people AS (
    SELECT
        list_sort(list(DISTINCT order_date)) AS days,
        (coalesce(days[2], (SELECT max(order_date) FROM fact)) - days[1]) // 7 AS week
    FROM fact
    WHERE customer_unique_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_unique_id
), weeks AS (
    SELECT
        week::INTEGER AS week,
        (SELECT count(*) FROM people longer WHERE longer.week >= people.week) AS waiting,
        count(days[2]) AS returned
    FROM people
    GROUP BY people.week
)
SELECT *, 1 - product(1 - returned / waiting) OVER (ORDER BY week) AS returned_share FROM weeks
