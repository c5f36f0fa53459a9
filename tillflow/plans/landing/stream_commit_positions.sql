WITH seen AS (
    SELECT
        run_no, partition_id, msg_offset, status,
        run_no = 2 OR NOT bool_or(sent_at >= '2024-04-01')
            OVER (PARTITION BY run_no, partition_id ORDER BY msg_offset) AS is_read
    FROM ${messages}, (VALUES (1), (2)) AS runs(run_no)
)
SELECT
    run_no, 'sql-writer' AS group_name, partition_id,
    max(msg_offset) FILTER (is_read) + 1 AS next_offset,
    count(*) FILTER (is_read AND status = 'ok') AS landed_rows,
    count(*) FILTER (NOT is_read) AS unread_messages
FROM seen
GROUP BY ALL
