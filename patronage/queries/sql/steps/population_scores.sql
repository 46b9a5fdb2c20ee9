-- Values, scores and segment within each population. States share one snapshot time.
WITH totals AS (
    SELECT
        kind, scope, customer_unique_id,
        max(order_purchase_timestamp) AS last_purchase,
        count(*) AS frequency,
        sum(payment_value) AS spend,
        max(max(order_purchase_timestamp)) OVER (PARTITION BY kind, if(kind = 'state', '', scope))
            + INTERVAL 24 HOURS AS snapshot_time
    FROM populations
    GROUP BY kind, scope, customer_unique_id
), valued AS (
    SELECT
        kind, scope, customer_unique_id, last_purchase,
        date_sub('day', last_purchase, snapshot_time) AS recency,
        frequency,
        -- Half a cent above an even cent goes down to it; everything else rounds as usual.
        if(abs(spend) % 0.02 = 0.005, trunc(spend, 2), round(spend, 2)) AS monetary
    FROM totals
    WHERE customer_unique_id IS NOT NULL
), cuts AS (
    SELECT
        kind, scope,
        quantile_cont(recency, [0.25, 0.5, 0.75]) AS r,
        quantile_cont(frequency, [0.25, 0.5, 0.75]) AS f,
        quantile_cont((monetary * 100)::BIGINT, [0.25, 0.5, 0.75]) AS m
    FROM valued
    GROUP BY kind, scope
)
SELECT kind, scope, customer_unique_id, recency, frequency, monetary, codes.*, last_purchase
FROM valued
JOIN cuts USING (kind, scope)
JOIN score_codes codes
    ON r_score = coalesce(1 + len([cut FOR cut IN r IF recency <= cut]), 1)
    AND f_score = 1 + len([cut FOR cut IN f IF frequency > cut])
    AND m_score = 1 + len([cut FOR cut IN m IF monetary * 100 > cut])
