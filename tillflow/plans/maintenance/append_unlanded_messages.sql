SELECT ${fields} FROM ${topic_lines}
EXCEPT ALL
SELECT ${fields} FROM invoice_lines
