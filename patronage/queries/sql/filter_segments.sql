SELECT filter_id, scored.* REPLACE (monetary::DOUBLE AS monetary)
FROM report_filters
JOIN scored ON segments IS NULL OR list_contains(segments, segment)
