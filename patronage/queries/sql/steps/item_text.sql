SELECT
    CASE WHEN NOT list_contains(missing, COLUMNS('_id$|price|freight'))
        THEN COLUMNS('_id$|price|freight') END,
    line_number, load_date
FROM reading_rules, raw_order_items
