WITH contents AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS support
    FROM item_text
    WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM fact)
    GROUP BY order_id, product_id
)
SELECT
    a.product_id AS product_a, b.product_id AS product_b,
    count(*) AS baskets, a.support AS baskets_a, b.support AS baskets_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.support * b.support) AS lift
FROM contents a
JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support
HAVING count(*) >= 3
