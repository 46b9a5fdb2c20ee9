SELECT
    segment, payment_type,
    count(DISTINCT customer_unique_id) AS people,
    100 * people / segment_size AS people_percent,
    count(*) AS payment_rows,
    coalesce(sum(payment_value), 0)::DOUBLE AS amount
FROM person_payments
JOIN (SELECT *, count(*) OVER (PARTITION BY segment) AS segment_size FROM scored)
    USING (customer_unique_id)
GROUP BY segment, payment_type, segment_size
