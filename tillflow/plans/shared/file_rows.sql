(WITH cells AS MATERIALIZED ${file_cells} SELECT * FROM ${typed_cells})
