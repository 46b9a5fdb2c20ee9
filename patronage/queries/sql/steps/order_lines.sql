-- Each order of the fact once, divided by product and seller.
SELECT
    order_id, product_id, seller_id, order_purchase_timestamp, customer_unique_id, payment_value,
    count(items.order_id) AS units,
    coalesce(sum(price), 0) AS total_price,
    coalesce(sum(freight_value), 0) AS total_freight
FROM (
    SELECT * FROM fact QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1
)
LEFT JOIN typed_items items USING (order_id)
GROUP BY ALL
