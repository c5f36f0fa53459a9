SELECT partition_id, msg_offset, ${stored_fields}, ${derived_fields}
FROM ${messages}
WHERE status <> 'malformed'
