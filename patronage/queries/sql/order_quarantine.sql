SELECT ingest_seq, reason, order_id
FROM (
    SELECT
        ingest_seq, t.order_id,
        [
            time FOR time IN [
                t.order_purchase_timestamp, t.order_approved_at,
                t.order_delivered_carrier_date, t.order_delivered_customer_date
            ] IF time IS NOT NULL
        ] AS course,
        unnest([
            if(t.order_id IS NULL OR t.customer_id IS NULL, 'missing_id', NULL),
            if(t.order_status IN (
                'delivered', 'shipped', 'invoiced', 'processing', 'approved', 'created',
                'canceled', 'unavailable'
            ), NULL, 'unknown_status'),
            if(x.order_purchase_timestamp IS NULL, 'missing_purchase_time', NULL),
            if(list_count([
                x.order_purchase_timestamp, x.order_approved_at, x.order_delivered_carrier_date,
                x.order_delivered_customer_date, x.order_estimated_delivery_date
            ]) > list_count(course || [t.order_estimated_delivery_date]), 'unreadable_time', NULL),
            if(course <> list_sort(course), 'times_out_of_order', NULL)
        ]) AS reason
    FROM typed_orders t
    JOIN order_text x USING (ingest_seq)
)
WHERE reason IS NOT NULL
