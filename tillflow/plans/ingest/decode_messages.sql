SELECT partition_id, msg_offset, status, ${fields} FROM ${messages}
