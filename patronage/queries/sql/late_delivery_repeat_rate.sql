WITH firsts AS (
    SELECT * FROM fact WHERE customer_unique_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, ingest_seq
    )
), people AS (
    SELECT
        CASE order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE
            WHEN true THEN 'late' WHEN false THEN 'on_time' ELSE 'unknown'
        END AS first_delivery,
        EXISTS (
            FROM fact later
            WHERE later.customer_unique_id = firsts.customer_unique_id
                AND later.order_id <> firsts.order_id
                AND later.order_purchase_timestamp > firsts.order_purchase_timestamp
                AND later.order_purchase_timestamp
                    <= firsts.order_purchase_timestamp + INTERVAL 180 DAYS
        ) AS repeats
    FROM firsts
    JOIN typed_orders USING (ingest_seq)
    WHERE firsts.order_purchase_timestamp + INTERVAL 180 DAYS
        <= (SELECT max(order_purchase_timestamp) FROM fact)
)
SELECT
    first_delivery,
    count(*) AS people,
    count(*) FILTER (repeats) AS repeat_people,
    repeat_people / count(*) AS repeat_rate
FROM people
GROUP BY first_delivery
