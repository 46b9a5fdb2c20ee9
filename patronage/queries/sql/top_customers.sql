SELECT
    filter_id, spend_rank::INTEGER AS spend_rank, customer_unique_id, segment,
    recency, frequency, monetary::DOUBLE AS monetary
FROM top_spenders
