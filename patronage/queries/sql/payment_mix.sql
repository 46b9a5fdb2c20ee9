SELECT
    payment_type,
    count(*) AS payment_rows,
    100 * count(*) / sum(count(*)) OVER () AS share_percent,
    (row_number() OVER (ORDER BY count(*) DESC, payment_type))::INTEGER AS share_rank
FROM payment_text
WHERE payment_type IS NOT NULL
GROUP BY payment_type
