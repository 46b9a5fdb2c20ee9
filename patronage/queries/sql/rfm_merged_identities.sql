SELECT
    group_id,
    merged.* EXCLUDE (kind, scope, customer_unique_id, last_purchase)
        REPLACE (monetary::DOUBLE AS monetary),
    merged_people
FROM population_scores merged
JOIN (
    SELECT group_id, count(*) AS merged_people
    FROM scored JOIN linked_people USING (customer_unique_id) GROUP BY group_id
) ON group_id = customer_unique_id
WHERE kind = 'merged'
