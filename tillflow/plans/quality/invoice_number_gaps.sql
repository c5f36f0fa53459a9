WITH used AS (
    SELECT DISTINCT regexp_extract(invoice_no, '\d+')::BIGINT AS n
    FROM invoice_lines
    WHERE regexp_full_match(invoice_no, '[A-Z]?\d{1,18}')
),
steps AS (SELECT n + 1 AS gap_start, lead(n) OVER (ORDER BY n) - 1 AS gap_end FROM used)
SELECT *, gap_end - gap_start + 1 AS missing_numbers FROM steps WHERE gap_end >= gap_start
