SELECT
    latest.* EXCLUDE (kind, scope, last_purchase) REPLACE (latest.monetary::DOUBLE AS monetary),
    scored.segment AS standard_segment
FROM population_scores latest
JOIN scored USING (customer_unique_id)
WHERE kind = 'current'
