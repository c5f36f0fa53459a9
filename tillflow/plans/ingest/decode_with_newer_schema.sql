SELECT partition_id, msg_offset, ${fields}, schema_version, channel FROM ${topic_lines}
