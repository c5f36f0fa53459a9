WITH covered AS (
    SELECT reader.group_name, sent_at, min(committed_at) AS covered_at
    FROM topic_messages AS message
    CROSS JOIN (SELECT DISTINCT group_name FROM offset_commits) AS reader
    LEFT JOIN offset_commits AS stored
        ON stored.group_name = reader.group_name
        AND stored.partition_id = message.partition_id
        AND next_offset > msg_offset
    GROUP BY reader.group_name, message.partition_id, msg_offset, sent_at
), days AS (
    SELECT
        group_name, sent_at::DATE AS sent_day, count(*) AS messages, count(covered_at) AS n,
        list_sort(
            list(greatest(epoch_us(covered_at) - epoch_us(sent_at), 0) // 1000)
            FILTER (covered_at IS NOT NULL)
        ) AS waits
    FROM covered
    GROUP BY ALL
)
SELECT
    group_name, sent_day, messages, messages - n AS uncommitted,
    waits[(n + 1) // 2] AS median_wait_ms,
    waits[(99 * n + 99) // 100] AS p99_wait_ms,
    waits[n] AS max_wait_ms
FROM days
