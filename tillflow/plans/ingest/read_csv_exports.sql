SELECT * FROM ${file_cells}
