WITH valued AS (
    SELECT
        customer_unique_id,
        date_sub(
            'day',
            max(order_purchase_timestamp),
            max(max(order_purchase_timestamp)) OVER () + INTERVAL 24 HOURS
        ) AS recency,
        count(*) AS frequency,
        sum(payment_value) AS spend,
        if(abs(spend) % 0.02 = 0.005, trunc(spend, 2), round(spend, 2)) AS monetary,
        sum(total_price) AS total_price,
        sum(total_freight) AS total_freight,
        count(*) FILTER (is_assumed) AS assumed_orders
    FROM file_fact
    GROUP BY customer_unique_id
    QUALIFY customer_unique_id IS NOT NULL
), cuts AS (
    SELECT
        quantile_cont(recency, [0.25, 0.5, 0.75]) AS r,
        quantile_cont(frequency, [0.25, 0.5, 0.75]) AS f,
        quantile_cont((monetary * 100)::BIGINT, [0.25, 0.5, 0.75]) AS m
    FROM valued
)
SELECT
    customer_unique_id, recency, frequency, monetary::DOUBLE AS monetary, codes.*,
    total_price::DOUBLE AS total_price, total_freight::DOUBLE AS total_freight, assumed_orders
FROM valued
CROSS JOIN cuts
JOIN score_codes codes
    ON r_score = coalesce(1 + len([cut FOR cut IN r IF recency <= cut]), 1)
    AND f_score = 1 + len([cut FOR cut IN f IF frequency > cut])
    AND m_score = 1 + len([cut FOR cut IN m IF valued.monetary * 100 > cut])
