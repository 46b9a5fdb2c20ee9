SELECT
    people.*,
    row_number() OVER (PARTITION BY filter_id ORDER BY monetary DESC, customer_unique_id)
        AS spend_rank
FROM sliced_people people
JOIN report_filters USING (filter_id)
QUALIFY spend_rank <= least(100, greatest(5, coalesce(top_n, 25)))
