WITH judged AS (
    SELECT
        own.ingest_seq, own.customer_unique_id AS person,
        coalesce(owner.recency > 540, false) AS erased
    FROM typed_customers own
    LEFT JOIN first_customer_rows record USING (customer_id)
    LEFT JOIN scored owner
        ON owner.customer_unique_id = coalesce(own.customer_unique_id, record.customer_unique_id)
)
SELECT
    ingest_seq, customer_id,
    if(erased, NULL, person) AS customer_unique_id,
    if(erased, NULL, customer_zip_code_prefix) AS customer_zip_code_prefix,
    if(erased, NULL, customer_city) AS customer_city,
    customer_state, erased, codes.segment
FROM judged
JOIN customer_text USING (ingest_seq)
LEFT JOIN (
    SELECT
        customer_unique_id AS person, recency, frequency, monetary,
        quantile_cont(recency, [0.25, 0.5, 0.75]) OVER () AS r,
        quantile_cont(frequency, [0.25, 0.5, 0.75]) OVER () AS f,
        quantile_cont((monetary * 100)::BIGINT, [0.25, 0.5, 0.75]) OVER () AS m
    FROM scored
    WHERE recency IS NULL OR recency <= 540
) remaining USING (person)
LEFT JOIN score_codes codes
    ON r_score = coalesce(1 + len([cut FOR cut IN r IF recency <= cut]), 1)
    AND f_score = 1 + len([cut FOR cut IN f IF frequency > cut])
    AND m_score = 1 + len([cut FOR cut IN m IF monetary * 100 > cut])
