WITH applied AS MATERIALIZED (
    SELECT * FROM ${export_rows}
    WHERE invoice_no <> 'nan'
    QUALIFY bool_and(accepted) OVER (PARTITION BY invoice_no)
)
SELECT ${stored_fields}, 'kept' AS origin
FROM invoice_lines
ANTI JOIN applied USING (invoice_no)
UNION ALL
SELECT ${stored_fields}, if(invoice_no IN (SELECT invoice_no FROM invoice_lines), 'replaced', 'inserted')
FROM applied
