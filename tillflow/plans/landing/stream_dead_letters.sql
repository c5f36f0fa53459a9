SELECT
    partition_id, msg_offset, sent_at, msg_key, msg_value,
    if(status = 'ok', 'bad_date', status) AS reason
FROM ${messages}
WHERE invoice_time IS NULL
