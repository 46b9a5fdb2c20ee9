SELECT
    customer_id,
    count(*) AS row_count,
    count(DISTINCT [every.customer_unique_id]) AS person_variants,
    count(DISTINCT [every.customer_state]) AS state_variants,
    kept.customer_unique_id AS kept_person,
    kept.customer_state AS kept_state
FROM typed_customers every
JOIN first_customer_rows kept USING (customer_id)
GROUP BY ALL
HAVING person_variants > 1 OR state_variants > 1
