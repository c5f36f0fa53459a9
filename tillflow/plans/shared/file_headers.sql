(
    SELECT
        file_id,
        coalesce(row_cells, []) AS header,
        NOT list_has_all(
            coalesce(row_cells, []),
            ['InvoiceNo', 'StockCode', 'Quantity', 'InvoiceDate', 'UnitPrice', 'Country']
        ) AS refused
    FROM csv_files
    LEFT JOIN (SELECT * FROM ${split_files} WHERE row_no = 0) USING (file_id)
)
