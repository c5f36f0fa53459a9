SELECT ${fields}, ${derived_fields} FROM ${file_rows} WHERE accepted
