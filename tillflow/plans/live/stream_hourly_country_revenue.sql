SELECT
    date_trunc('hour', invoice_time) AS window_start,
    country,
    count(*) AS line_count,
    ${sales_amount},
    ${return_amount}
FROM ${topic_lines}
WHERE invoice_time IS NOT NULL
GROUP BY ALL
