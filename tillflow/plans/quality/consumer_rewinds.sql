WITH steps AS (
    SELECT
        *,
        lag(next_offset) OVER (
            PARTITION BY group_name, partition_id ORDER BY committed_at, commit_id
        ) AS previous_offset
    FROM offset_commits
)
SELECT
    commit_id, group_name, partition_id, committed_at, previous_offset, next_offset,
    previous_offset - next_offset AS offsets_rewound
FROM steps
WHERE next_offset < previous_offset
