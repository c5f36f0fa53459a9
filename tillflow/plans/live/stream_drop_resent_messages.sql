SELECT partition_id, msg_offset, sent_at, ${fields}
FROM ${topic_lines}
QUALIFY coalesce(
    sent_at > INTERVAL 10 MINUTE
        + lag(sent_at) OVER (PARTITION BY msg_value ORDER BY sent_at, partition_id, msg_offset),
    true
)
