WITH loaded AS (
    SELECT 1 AS load_no, ${fields} FROM invoice_lines
    UNION ALL
    SELECT 2, ${fields} FROM ${export_rows}
    WHERE accepted AND invoice_no <> 'nan' AND invoice_no NOT IN (SELECT invoice_no FROM invoice_lines)
), known AS (
    SELECT * REPLACE (
        if(stock_code IN ('', 'nan'), NULL, stock_code) AS stock_code,
        if(country IN ('', 'nan'), NULL, country) AS country
    ), ${line_facts}
    FROM loaded
), first_loads AS (
    SELECT *,
        min(load_no) OVER (PARTITION BY stock_code) AS product_load,
        min(load_no) OVER (PARTITION BY customer_id) AS customer_load,
        min(load_no) OVER (PARTITION BY country) AS country_load
    FROM known
)
SELECT
    load_no, invoice_no,
    coalesce(10000 * year(invoice_time) + 100 * month(invoice_time) + day(invoice_time), 0)::INTEGER
        AS date_key,
    if(stock_code IS NULL, 0,
        dense_rank() OVER (PARTITION BY stock_code IS NULL ORDER BY product_load, stock_code)
    ) AS product_key,
    stock_code,
    if(customer_id IS NULL, 0,
        dense_rank() OVER (PARTITION BY customer_id IS NULL ORDER BY customer_load, customer_id)
    ) AS customer_key,
    customer_id,
    if(country IS NULL, 0,
        dense_rank() OVER (PARTITION BY country IS NULL ORDER BY country_load, country)
    ) AS country_key,
    country, quantity, unit_price, amount AS total_amount
FROM first_loads
