-- The non-empty lines of every file, split into unquoted fields.
SELECT
    file_id, line_no, line,
    [
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
FROM (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT
            file_id,
            regexp_split_to_array(regexp_replace(csv_text, '^\x{feff}', ''), '\r?\n') AS lines
        FROM csv_exports
    )
)
WHERE line <> ''
