SELECT
    file_id, files.feed, status,
    coalesce(array_to_string(absent, ','), '') AS missing_columns,
    count(*) FILTER (good) AS good_lines,
    count(*) FILTER (NOT good) AS bad_lines,
    load_date
FROM judged_files files
LEFT JOIN judged_lines USING (file_id)
GROUP BY ALL
