WITH marked AS (
    SELECT
        *,
        invoice_time >= INTERVAL 30 MINUTE
            + lag(invoice_time) OVER (PARTITION BY customer_id ORDER BY invoice_time) AS opens
    FROM ${topic_lines}
    WHERE customer_id IS NOT NULL AND invoice_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY invoice_time) AS visit
    FROM marked
)
SELECT
    customer_id,
    min(invoice_time) AS session_start,
    max(invoice_time) AS session_end,
    count(*) AS line_count,
    count(DISTINCT nullif(invoice_no, 'nan')) AS invoices,
    sum(quantity)::BIGINT AS net_quantity
FROM numbered
GROUP BY customer_id, visit
