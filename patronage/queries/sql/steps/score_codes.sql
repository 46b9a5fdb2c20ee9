SELECT
    r::INTEGER AS r_score, f::INTEGER AS f_score, m::INTEGER AS m_score,
    concat(r, f, m) AS rfm_score,
    CASE
        WHEN rfm_score GLOB '[34][34][34]' THEN 'VIP High-Spender'
        WHEN rfm_score GLOB '?[34][12]' THEN 'Frequent Bargain Buyer'
        WHEN rfm_score GLOB '4[12]?' THEN 'New Potential'
        WHEN rfm_score GLOB '?1[34]' THEN 'One-Time Big Purchase'
        WHEN rfm_score GLOB '[12][12]?' THEN 'At Risk'
        ELSE 'Opportunity Segment'
    END AS segment
FROM range(1, 5) rs(r), range(1, 5) fs(f), range(1, 5) ms(m)
