-- Every field of every good line read as text, as a time and as an amount, to be picked by the
-- place of its name in the header.
SELECT
    file_id, feed, line_no,
    map_from_entries([(name, list_position(header, name)) FOR name IN list_distinct(header)])
        AS place,
    [if(list_contains(missing, field), NULL, field) FOR field IN fields] AS texts,
    [try_cast(regexp_extract(field, a_time, 1) AS TIMESTAMP) FOR field IN fields] AS times,
    [try_cast(regexp_extract(field, an_amount, 1) AS DECIMAL(18, 4)) FOR field IN fields] AS amounts
FROM reading_rules
JOIN judged_lines ON good
