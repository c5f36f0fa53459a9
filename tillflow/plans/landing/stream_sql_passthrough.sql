SELECT ${stored_fields} FROM ${topic_lines}
