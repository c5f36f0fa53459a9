WITH contents AS (
    SELECT min(file_id) AS file_id, count(*) AS deliveries, min(arrived_at) AS first_arrived_at
    FROM csv_files
    GROUP BY file_bytes
)
SELECT
    file_id, deliveries, first_arrived_at, refused,
    count(*) FILTER (accepted) AS rows_loaded,
    count(*) FILTER (NOT accepted) AS rows_rejected
FROM contents
JOIN ${file_headers} USING (file_id)
LEFT JOIN ${file_rows} USING (file_id)
GROUP BY ALL
