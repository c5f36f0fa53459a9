WITH records AS (SELECT ${fields} FROM ${file_rows} WHERE accepted)
SELECT * FROM ${encoded_records}
