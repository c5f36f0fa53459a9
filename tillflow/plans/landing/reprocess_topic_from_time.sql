WITH starts AS (
    SELECT partition_id, min(msg_offset) AS first_offset
    FROM topic_messages
    WHERE sent_at >= TIMESTAMP '2024-04-01'
    GROUP BY ALL
)
SELECT partition_id, msg_offset, ${fields}, ${derived_fields}
FROM ${topic_lines}
JOIN starts USING (partition_id)
WHERE msg_offset >= first_offset
