-- Revenue is compared in whole ten-thousandths, whose halves and quarters are exact as doubles.
WITH units AS (
    SELECT order_date, (revenue * 10000)::HUGEINT AS amount FROM daily_series
), compared AS (
    SELECT
        today.*,
        earlier.amount AS past,
        median(earlier.amount) OVER (PARTITION BY today.order_date) AS usual
    FROM units today
    JOIN units earlier ON today.order_date - earlier.order_date IN (7, 14, 21, 28, 35, 42, 49, 56)
)
SELECT
    order_date, amount / 10000 AS revenue, usual / 10000 AS expected_revenue,
    median(abs(past - usual)) / 10000 AS typical_deviation,
    CASE
        WHEN amount - usual > 5 * median(abs(past - usual)) THEN 'high'
        WHEN usual - amount > 5 * median(abs(past - usual)) THEN 'low'
        ELSE 'normal'
    END AS finding
FROM compared
GROUP BY order_date, amount, usual
HAVING count(*) = 8
