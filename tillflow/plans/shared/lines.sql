(SELECT *, ${line_facts} FROM invoice_lines)
