(WITH cells AS (SELECT * FROM csv_rows) SELECT * FROM ${typed_cells})
