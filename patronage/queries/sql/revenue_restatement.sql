WITH compared AS (
    SELECT
        order_month, fact.payment_value,
        (
            SELECT sum(coalesce(p.payment_value, 0)) FROM typed_payments p
            WHERE p.order_id = fact.order_id
                AND greatest(p.load_date, o.load_date) <= order_month + INTERVAL 1 MONTH
        ) AS reported
    FROM fact
    JOIN raw_orders o USING (ingest_seq)
    WHERE order_month IS NOT NULL
)
SELECT
    order_month,
    count(reported) AS reported_orders,
    coalesce(sum(reported), 0)::DOUBLE AS reported_revenue,
    count(*) AS final_orders,
    sum(payment_value)::DOUBLE AS final_revenue,
    (sum(payment_value) - coalesce(sum(reported), 0))::DOUBLE AS restated_revenue
FROM compared
GROUP BY order_month
