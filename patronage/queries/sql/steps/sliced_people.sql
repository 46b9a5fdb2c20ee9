SELECT filter_id, scored.*
FROM (SELECT DISTINCT filter_id, customer_unique_id FROM sliced_orders)
JOIN scored USING (customer_unique_id)
JOIN report_filters USING (filter_id)
WHERE segments IS NULL OR list_contains(segments, segment)
