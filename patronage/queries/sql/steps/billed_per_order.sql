SELECT
    order_id,
    coalesce(sum(price), 0) AS total_price,
    coalesce(sum(freight_value), 0) AS total_freight
FROM typed_items
WHERE order_id IS NOT NULL
GROUP BY order_id
