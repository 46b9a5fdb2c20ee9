SELECT
    coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS order_month,
    count(*) AS orders,
    count(DISTINCT customer_unique_id) AS people,
    sum(payment_value)::DOUBLE AS payment_value,
    sum(total_price)::DOUBLE AS total_price,
    sum(total_freight)::DOUBLE AS total_freight,
    min(order_purchase_timestamp) AS first_purchase,
    max(order_purchase_timestamp) AS last_purchase
FROM fact
GROUP BY 1
