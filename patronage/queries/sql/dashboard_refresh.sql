WITH contents(filter_id, panel, row_count, revenue) AS (
    SELECT filter_id, 'kpis', 1, sum(monetary)::DOUBLE
    FROM report_filters LEFT JOIN sliced_people USING (filter_id) GROUP BY 1
    UNION ALL
    SELECT filter_id, 'segments', count(DISTINCT segment), sum(monetary)::DOUBLE
    FROM sliced_people GROUP BY 1
    UNION ALL
    SELECT filter_id, 'scatter', count(*), sum(monetary)::DOUBLE
    FROM sliced_people GROUP BY 1
    UNION ALL
    SELECT filter_id, 'histograms', count(*), NULL FROM histogram_bins GROUP BY 1
    UNION ALL
    SELECT filter_id, 'top_customers', count(*), sum(monetary)::DOUBLE
    FROM top_spenders GROUP BY 1
    UNION ALL
    SELECT filter_id, 'trend', count(DISTINCT order_date), sum(payment_value)::DOUBLE
    FROM sliced_orders GROUP BY 1
)
SELECT
    filter_id, panel,
    coalesce(row_count, 0) AS row_count,
    if(panel = 'histograms', NULL, coalesce(revenue, 0))::DOUBLE AS revenue
FROM (
    SELECT
        filter_id,
        unnest(['kpis', 'segments', 'scatter', 'histograms', 'top_customers', 'trend']) AS panel
    FROM report_filters
)
LEFT JOIN contents USING (filter_id, panel)
