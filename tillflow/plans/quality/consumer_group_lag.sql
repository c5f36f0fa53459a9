WITH positions AS (
    SELECT
        group_name,
        partition_id,
        first(next_offset ORDER BY committed_at DESC, commit_id DESC) AS next_offset
    FROM offset_commits
    GROUP BY ALL
),
addressed AS (
    SELECT *, unnest((SELECT list(DISTINCT group_name) FROM offset_commits)) AS group_name
    FROM topic_messages
)
SELECT
    group_name,
    partition_id,
    next_offset,
    max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS unread_messages,
    min(sent_at) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_unread_at
FROM addressed
LEFT JOIN positions USING (group_name, partition_id)
GROUP BY ALL
