SELECT
    partition_id,
    count(*) AS messages,
    count(*) FILTER (status <> 'malformed') AS landed,
    count(*) FILTER (status = 'malformed') AS quarantined,
    0::BIGINT AS missing,
    0::BIGINT AS surplus,
    NULL::BIGINT AS first_faulty_offset
FROM ${messages}
GROUP BY partition_id
