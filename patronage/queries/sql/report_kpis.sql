SELECT
    filter_id,
    count(customer_unique_id) AS total_customers,
    coalesce(sum(monetary), 0)::DOUBLE AS total_revenue,
    coalesce(sum(frequency) / count(frequency), 0) AS avg_frequency,
    coalesce(sum(recency) / count(recency), 0) AS avg_recency
FROM report_filters
LEFT JOIN sliced_people USING (filter_id)
GROUP BY filter_id
