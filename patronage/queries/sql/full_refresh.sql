SELECT 'customers_clean' AS table_name, count(*) AS row_count, NULL::DOUBLE AS amount_total
FROM first_customer_rows
UNION ALL SELECT 'payments_agg', count(*), coalesce(sum(payment_value), 0) FROM paid_per_order
UNION ALL SELECT 'items_agg', count(*), coalesce(sum(total_price), 0) FROM billed_per_order
UNION ALL SELECT 'orders_rfm', count(*), coalesce(sum(payment_value), 0) FROM fact
UNION ALL SELECT 'rfm', count(*), coalesce(sum(monetary), 0) FROM scored
