SELECT
    recent.* EXCLUDE (kind, scope, last_purchase) REPLACE (recent.monetary::DOUBLE AS monetary),
    scored.segment AS lifetime_segment
FROM population_scores recent
JOIN scored USING (customer_unique_id)
WHERE kind = 'year'
