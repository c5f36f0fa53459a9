(
    WITH located AS (
        SELECT
            file_id,
            row_no,
            len(row_cells) > len(header) AS overlong,
            CASE WHEN len(row_cells) <= len(header) THEN list_transform(
                ${declared_headers}, lambda name: nullif(row_cells[list_position(header, name)], '')
            ) END AS cell
        FROM ${split_files}
        JOIN ${file_headers} USING (file_id)
        WHERE row_no > 0 AND NOT refused
    )
    SELECT
        file_id, row_no, overlong,
        cell[1] AS invoice_no, cell[2] AS stock_code, cell[3] AS description, cell[4] AS quantity,
        cell[5] AS invoice_date, cell[6] AS unit_price, cell[7] AS customer_id, cell[8] AS country
    FROM located
)
