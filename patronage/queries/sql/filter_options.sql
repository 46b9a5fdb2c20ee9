SELECT
    option_kind,
    row_number() OVER (PARTITION BY option_kind ORDER BY option_value) AS sort_position,
    option_value
FROM (
    SELECT 'segment', segment FROM scored
    UNION SELECT 'state', state_label FROM fact
    UNION SELECT 'first_date', min(order_date)::VARCHAR FROM fact
    UNION SELECT 'last_date', max(order_date)::VARCHAR FROM fact
) AS choices(option_kind, option_value)
