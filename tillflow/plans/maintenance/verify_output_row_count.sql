SELECT count(*) AS row_count FROM invoice_lines
