WITH gaps AS (
    SELECT
        customer_unique_id,
        lag(time) OVER (PARTITION BY customer_unique_id ORDER BY time) AS previous,
        date_sub('day', previous, time) AS days
    FROM (SELECT DISTINCT customer_unique_id, order_purchase_timestamp AS time FROM fact)
)
SELECT
    segment,
    count(DISTINCT customer_unique_id) AS people,
    count(*) AS gaps,
    sum(days) / count(*) AS mean_days,
    quantile_cont(days, 0.5) AS median_days,
    -- Between whole days this percentile is a whole number of tenths.
    round(quantile_cont(days, 0.9), 1) AS p90_days
FROM gaps
JOIN scored USING (customer_unique_id)
WHERE days IS NOT NULL
GROUP BY segment
