SELECT
    filter_id, segment,
    count(*) AS customer_count,
    sum(monetary)::DOUBLE AS revenue,
    revenue / nullif(sum(sum(monetary)) OVER (PARTITION BY filter_id), 0) AS revenue_share,
    (row_number() OVER (PARTITION BY filter_id ORDER BY sum(monetary) DESC, segment))::INTEGER
        AS revenue_rank
FROM sliced_people
GROUP BY filter_id, segment
