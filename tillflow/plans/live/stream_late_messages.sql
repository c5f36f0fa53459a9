WITH marked AS (
    SELECT
        partition_id, msg_offset, invoice_no, invoice_time,
        max(invoice_time) OVER (
            PARTITION BY partition_id ORDER BY msg_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS high_mark
    FROM ${topic_lines}
)
SELECT *, date_diff('minute', invoice_time, high_mark) AS minutes_behind
FROM marked
WHERE minutes_behind > 120
