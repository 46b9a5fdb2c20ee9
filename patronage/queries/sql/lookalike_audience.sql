WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY customer_unique_id) AS products
    FROM (
        SELECT DISTINCT customer_unique_id, segment, product_id
        FROM order_lines JOIN scored USING (customer_unique_id)
        WHERE product_id IS NOT NULL
    )
), matches AS (
    SELECT
        candidate.customer_unique_id, candidate.segment, vip.customer_unique_id AS vip_id,
        count(*) AS shared,
        count(*) / (any_value(candidate.products + vip.products) - count(*)) AS similarity
    FROM owned candidate JOIN owned vip USING (product_id)
    WHERE candidate.segment != 'VIP High-Spender' AND vip.segment = 'VIP High-Spender'
    GROUP BY ALL
    HAVING shared >= 2 AND similarity >= 0.5
)
SELECT
    customer_unique_id, segment,
    count(*) OVER (PARTITION BY customer_unique_id) AS matching_vips,
    vip_id AS closest_vip, shared AS shared_products, similarity
FROM matches
QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY similarity DESC, vip_id) = 1
