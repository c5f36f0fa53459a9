SELECT
    coalesce(left(invoice_time::VARCHAR, 7), 'undated') AS export_month,
    if(invoice_no IN ${missing_words}, 'nan', invoice_no) AS invoice_no,
    if(stock_code IN ${missing_words}, 'nan', stock_code) AS stock_code,
    if(description IN ${missing_words}, NULL, description) AS description,
    quantity,
    if(invoice_date IN ${missing_words}, 'nan', invoice_date) AS invoice_date,
    unit_price,
    customer_id,
    if(country IN ${missing_words}, 'nan', country) AS country
FROM ${lines}
WHERE NOT isinf(unit_price) AND NOT regexp_matches(
    concat(invoice_no, stock_code, description, invoice_date, country), '\r|[^\x00-\xFF]'
)
