(
    -- Every row of every file as a list of cells; the header is row 0.
    WITH texts AS (
        SELECT
            file_id,
            array_to_string(
                list_transform(
                    regexp_extract_all(hex(file_bytes), '..'),
                    lambda byte: chr(('0x' || byte)::INTEGER)
                ),
                ''
            ) AS content
        FROM csv_files
    ),
    files AS (
        SELECT file_id, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS file_rows FROM texts
    ),
    numbered AS (
        SELECT file_id, unnest(range(len(file_rows))) AS row_no, unnest(file_rows) AS content
        FROM files
    )
    SELECT
        file_id,
        row_no,
        list_transform(
            regexp_extract_all(',' || content, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
        ) AS row_cells
    FROM numbered
)
