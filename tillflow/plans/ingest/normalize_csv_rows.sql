SELECT row_id, ${fields} FROM ${export_rows} WHERE accepted
