-- The order fact of the outlet files, with exact money.
WITH delivered AS (
    SELECT
        texts[place['order_id']] AS order_id,
        texts[place['customer_id']] AS customer_id,
        times[place['order_purchase_timestamp']] AS order_purchase_timestamp,
        place['order_status'] IS NULL AS is_assumed
    FROM file_values
    WHERE feed = 'orders'
        AND (place['order_status'] IS NULL OR texts[place['order_status']] = 'delivered')
), paid AS (
    SELECT texts[place['order_id']] AS order_id, sum(amounts[place['payment_value']]) AS amount
    FROM file_values WHERE feed = 'payments' GROUP BY 1
), billed AS (
    SELECT
        texts[place['order_id']] AS order_id,
        sum(amounts[place['price']]) AS price,
        sum(amounts[place['freight_value']]) AS freight
    FROM file_values WHERE feed = 'order_items' AND place['price'] IS NOT NULL GROUP BY 1
), records AS (
    SELECT
        texts[place['customer_id']] AS record_id,
        regexp_replace(texts[place['customer_unique_id']], padding, '', 'g') AS stripped,
        if(list_contains(missing, stripped), NULL, stripped) AS customer_unique_id,
        texts[place['customer_state']] AS customer_state
    FROM file_values, reading_rules
    WHERE feed = 'customers'
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY file_id, line_no) = 1
)
SELECT
    order_id, customer_id, order_purchase_timestamp,
    coalesce(amount, 0) AS payment_value,
    customer_unique_id, customer_state,
    coalesce(price, 0) AS total_price,
    coalesce(freight, 0) AS total_freight,
    is_assumed
FROM delivered
JOIN paid USING (order_id)
LEFT JOIN billed USING (order_id)
LEFT JOIN records ON record_id IS NOT DISTINCT FROM customer_id
