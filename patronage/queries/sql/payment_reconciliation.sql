SELECT
    order_id, paid::DOUBLE AS paid, billed::DOUBLE AS billed, gap::DOUBLE AS difference,
    CASE
        WHEN paid IS NULL THEN 'no_payment'
        WHEN billed IS NULL THEN 'no_items'
        WHEN gap > 0 THEN 'overpaid'
        ELSE 'underpaid'
    END AS finding
FROM (
    SELECT
        order_id, payment_value AS paid, total_price + total_freight AS billed,
        coalesce(paid, 0) - coalesce(billed, 0) AS gap
    FROM paid_per_order FULL JOIN billed_per_order USING (order_id)
)
WHERE paid IS NULL OR billed IS NULL OR abs(gap) > 0.01
