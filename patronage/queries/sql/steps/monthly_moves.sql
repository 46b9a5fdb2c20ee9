SELECT
    customer_unique_id, scope::DATE AS as_of_date, segment,
    lag(segment, 1, 'none') OVER (PARTITION BY customer_unique_id ORDER BY scope) AS from_segment
FROM population_scores
WHERE kind = 'month'
