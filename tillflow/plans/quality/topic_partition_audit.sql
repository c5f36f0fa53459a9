SELECT
    partition_id,
    count(*) AS messages,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS skipped_offsets,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) - count(msg_key) AS null_keys,
    count(DISTINCT msg_key) AS distinct_keys,
    count(*) FILTER (msg_key <> encode(invoice_no)) AS wrong_keys,
    count(*) FILTER (sent_at < previous) AS clock_steps_back
FROM (
    SELECT *, lag(sent_at) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS previous
    FROM ${messages}
)
GROUP BY partition_id
