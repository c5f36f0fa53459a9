invoice_time AS invoice_date_parsed, amount AS total_amount
