SELECT
    invoice_no,
    count(*) AS line_count,
    count(DISTINCT stock_code) AS products,
    min(invoice_time) AS invoice_time,
    min(customer_id) AS customer_id,
    first(country ORDER BY country_lines DESC, country) AS country,
    count(DISTINCT country) > 1 OR count(DISTINCT customer_id) > 1 AS conflicting,
    ${sales_amount},
    ${return_amount}
FROM (SELECT *, count(*) OVER (PARTITION BY invoice_no, country) AS country_lines FROM ${lines})
WHERE invoice_no <> 'nan'
GROUP BY invoice_no
