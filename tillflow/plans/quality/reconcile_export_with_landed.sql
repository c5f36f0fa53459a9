WITH sent AS (SELECT ${fields} FROM ${export_rows} WHERE accepted AND invoice_no <> 'nan'),
tagged AS (
    SELECT invoice_no, 'export' AS side FROM sent
    UNION ALL SELECT invoice_no, 'landed' FROM invoice_lines
    UNION ALL SELECT invoice_no, 'only export' FROM (FROM sent EXCEPT ALL FROM invoice_lines)
    UNION ALL SELECT invoice_no, 'only landed' FROM (FROM invoice_lines EXCEPT ALL FROM sent)
),
counts AS (
    SELECT
        invoice_no,
        count(*) FILTER (side = 'export') AS export_lines,
        count(*) FILTER (side = 'landed') AS landed_lines,
        count(*) FILTER (side = 'only export') AS only_in_export,
        count(*) FILTER (side = 'only landed') AS only_in_landed
    FROM tagged
    GROUP BY invoice_no
)
SELECT
    *,
    CASE
        WHEN landed_lines = 0 THEN 'not_landed'
        WHEN only_in_export + only_in_landed = 0 THEN 'same'
        ELSE 'different'
    END AS status
FROM counts
WHERE export_lines > 0
