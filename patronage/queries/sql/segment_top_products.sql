WITH bought AS (
    SELECT segment, product_id, count(DISTINCT customer_unique_id) AS buyers
    FROM fact
    JOIN scored USING (customer_unique_id)
    JOIN item_text USING (order_id)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    segment,
    (row_number() OVER (PARTITION BY segment ORDER BY buyers DESC, product_id))::INTEGER
        AS product_rank,
    product_id, buyers,
    (buyers / segment_size)
        / (sum(buyers) OVER (PARTITION BY product_id) / (SELECT count(*) FROM scored)) AS lift
FROM bought
JOIN (SELECT segment, count(*) AS segment_size FROM scored GROUP BY segment) USING (segment)
QUALIFY product_rank <= 10
