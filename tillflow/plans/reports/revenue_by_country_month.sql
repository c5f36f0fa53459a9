SELECT
    ['country_month', 'country', 'month', 'total'][grouping(country, invoice_month) + 1] AS grain,
    country,
    invoice_month,
    ${sales_amount},
    ${return_amount},
    count(*) AS line_count,
    count(DISTINCT nullif(invoice_no, 'nan')) AS invoices,
    count(DISTINCT customer_id) AS customers
FROM (SELECT *, date_trunc('month', invoice_time)::DATE AS invoice_month FROM ${lines})
WHERE (is_sale OR is_return) AND invoice_time IS NOT NULL
GROUP BY CUBE (country, invoice_month)
HAVING count(*) > 0
