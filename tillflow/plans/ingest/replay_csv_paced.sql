WITH chunks AS (
    SELECT
        file_id,
        (row_no + 499) // 500 AS chunk_no,
        count(*) AS rows_read,
        count(*) FILTER (accepted) AS rows_sent
    FROM ${file_rows}
    GROUP BY ALL
)
SELECT *, (sum(rows_sent) OVER (ORDER BY file_id, chunk_no))::BIGINT AS sent_so_far FROM chunks
