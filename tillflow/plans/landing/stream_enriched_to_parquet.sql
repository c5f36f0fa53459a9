SELECT ${stored_fields}, ${derived_fields} FROM ${messages} WHERE status <> 'malformed'
