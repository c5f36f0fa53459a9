SELECT ${fields}, ${derived_fields} FROM ${lines}
