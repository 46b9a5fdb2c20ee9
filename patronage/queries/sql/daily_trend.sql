SELECT filter_id, order_date, sum(payment_value)::DOUBLE AS revenue, count(*) AS orders
FROM sliced_orders
GROUP BY ALL
