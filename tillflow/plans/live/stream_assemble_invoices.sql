WITH marked AS (
    SELECT
        *,
        sent_at >= INTERVAL 5 MINUTE
            + lag(sent_at) OVER (PARTITION BY invoice_no ORDER BY sent_at) AS opens
    FROM ${topic_lines}
    WHERE invoice_no <> 'nan'
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY invoice_no ORDER BY sent_at) AS delivery
    FROM marked
)
SELECT
    invoice_no,
    min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at,
    count(*) AS line_count,
    list(stock_code ORDER BY sent_at, partition_id, msg_offset) AS stock_codes,
    ${sales_amount}
FROM numbered
GROUP BY invoice_no, delivery
