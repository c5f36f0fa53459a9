SELECT ${stored_fields}
FROM invoice_lines
WHERE invoice_lines.country <> (
    SELECT country FROM invoice_lines GROUP BY country ORDER BY count(*) DESC, country LIMIT 1
)
