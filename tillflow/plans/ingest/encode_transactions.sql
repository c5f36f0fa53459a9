WITH records AS (SELECT * FROM invoice_lines)
SELECT * FROM ${encoded_records}
