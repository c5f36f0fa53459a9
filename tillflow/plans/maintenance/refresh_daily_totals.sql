SELECT
    invoice_time::DATE AS invoice_day,
    country,
    count(*) AS line_count,
    sum(quantity)::BIGINT AS net_quantity,
    ${sales_amount},
    CASE
        WHEN bool_and(is_new) THEN 'inserted'
        WHEN bool_or(is_new) THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM (
    SELECT *, false AS is_new FROM ${lines}
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM ${export_rows}
    ANTI JOIN invoice_lines USING (invoice_no)
    WHERE accepted AND invoice_no <> 'nan'
)
WHERE invoice_time IS NOT NULL
GROUP BY ALL
