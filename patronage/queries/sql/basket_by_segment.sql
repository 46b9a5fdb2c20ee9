SELECT
    segment,
    count(*) AS orders,
    sum(payment_value)::DOUBLE / count(*) AS avg_order_value,
    median((payment_value * 10000)::HUGEINT) / 10000 AS median_order_value,
    sum(total_price)::DOUBLE AS total_price,
    sum(total_freight)::DOUBLE AS total_freight,
    sum(total_freight)::DOUBLE / nullif(sum(total_price + total_freight), 0) AS freight_share
FROM fact
JOIN scored USING (customer_unique_id)
GROUP BY segment
