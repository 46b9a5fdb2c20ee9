SELECT saved.filter_id, fact.*
FROM report_filters saved
JOIN fact
    ON order_date BETWEEN coalesce(start_date, order_date) AND coalesce(end_date, order_date)
    AND (states IS NULL OR len(states) = 0 OR list_contains(states, state_label))
