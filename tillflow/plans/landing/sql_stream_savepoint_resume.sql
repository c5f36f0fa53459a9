WITH stops AS (
    SELECT partition_id, first(next_offset ORDER BY committed_at DESC, commit_id DESC) AS stop_offset
    FROM offset_commits
    WHERE group_name = 'sql-writer' AND is_savepoint
    GROUP BY ALL
)
SELECT partition_id, msg_offset, if(msg_offset < stop_offset, 1, 2) AS run_no, ${stored_fields}
FROM ${topic_lines}
LEFT JOIN stops USING (partition_id)
