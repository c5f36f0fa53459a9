SELECT
    run_no,
    nullif(country, '') AS country,
    count(*) AS row_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity_total,
    max(invoice_time) AS latest_invoice_time
FROM (
    SELECT *, unnest(if(sent_at < TIMESTAMP '2024-04-01', [1, 2, 3], [2, 3])) AS run_no
    FROM ${messages}
    WHERE status <> 'malformed'
)
GROUP BY 1, 2
