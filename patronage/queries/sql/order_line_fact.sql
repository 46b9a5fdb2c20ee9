WITH priced AS (
    SELECT *, (greatest(total_price + total_freight, 0) * 10000)::HUGEINT AS billed FROM order_lines
), weighted AS (
    SELECT *, if(sum(billed) OVER (PARTITION BY order_id) = 0, 1, billed) AS weight FROM priced
), running AS (
    SELECT
        *,
        sum(weight) OVER (PARTITION BY order_id) AS whole,
        (abs(payment_value) * 10000)::HUGEINT * sum(weight) OVER in_order AS scaled,
        row_number() OVER in_order AS place
    FROM weighted
    WINDOW in_order AS (PARTITION BY order_id ORDER BY product_id NULLS FIRST, seller_id NULLS FIRST)
), rounded AS (
    SELECT *, sign(payment_value) * (scaled // whole + CASE
        WHEN 2 * (scaled % whole) > whole THEN 1
        WHEN 2 * (scaled % whole) = whole THEN (scaled // whole) % 2
        ELSE 0
    END) AS paid
    FROM running
)
SELECT
    order_id, product_id, seller_id, order_purchase_timestamp, customer_unique_id, units,
    total_price::DOUBLE AS total_price,
    total_freight::DOUBLE AS total_freight,
    (paid - lag(paid, 1, 0) OVER (PARTITION BY order_id ORDER BY place)) / 10000 AS paid_value
FROM rounded
