SELECT
    customer_unique_id,
    CASE
        WHEN was.segment IS NULL THEN 'added'
        WHEN now.segment IS NULL THEN 'removed'
        ELSE 'moved'
    END AS change_type,
    was.segment AS old_segment, now.segment AS new_segment,
    was.rfm_score AS old_rfm_score, now.rfm_score AS new_rfm_score
FROM (SELECT * FROM population_scores WHERE kind = 'earlier') was
FULL JOIN scored now USING (customer_unique_id)
WHERE was.segment IS DISTINCT FROM now.segment
