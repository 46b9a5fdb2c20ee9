SELECT
    feed, load_date,
    count(*) AS files,
    count(*) FILTER (status = 'accepted') AS accepted_files,
    count(*) FILTER (status = 'rejected') AS rejected_files,
    sum(good_lines)::BIGINT AS stored_rows,
    sum(bad_lines)::BIGINT AS quarantined_lines
FROM file_report
GROUP BY ALL
