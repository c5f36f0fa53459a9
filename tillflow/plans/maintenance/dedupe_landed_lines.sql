SELECT ${fields}, count(*) AS copies FROM invoice_lines GROUP BY ALL
