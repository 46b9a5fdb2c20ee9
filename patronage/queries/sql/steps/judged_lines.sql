SELECT
    file_id, feed, line_no, header, fields,
    len(regexp_extract_all(line, '"')) % 2 = 0 AND len(fields) <= len(header) AS good
FROM file_lines
JOIN judged_files USING (file_id)
WHERE status = 'accepted' AND line_no > header_no
