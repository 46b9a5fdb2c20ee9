SELECT
    rfm_score, codes.segment,
    count(customer_unique_id) AS people,
    coalesce(sum(monetary), 0)::DOUBLE AS revenue
FROM score_codes codes
LEFT JOIN scored USING (rfm_score)
GROUP BY ALL
