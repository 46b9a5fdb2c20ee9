SELECT
    customer_unique_id, monetary::DOUBLE AS monetary,
    row_number() OVER by_spend AS spend_rank,
    (sum(monetary) OVER by_spend)::DOUBLE AS cumulative_revenue,
    cumulative_revenue / nullif(sum(monetary) OVER (), 0) AS cumulative_share,
    ((spend_rank - 1) * 10 // count(*) OVER () + 1)::INTEGER AS decile
FROM scored
WINDOW by_spend AS (ORDER BY monetary DESC, customer_unique_id)
