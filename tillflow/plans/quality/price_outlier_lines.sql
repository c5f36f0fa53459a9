WITH medians AS (
    SELECT stock_code, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM ${product_sales}
    GROUP BY stock_code
    HAVING count(*) >= 10
)
SELECT
    invoice_no, stock_code, invoice_date, quantity, unit_price, median_price,
    if(unit_price > median_price, 'high', 'low') AS direction
FROM ${product_sales}
JOIN medians USING (stock_code)
WHERE unit_price > 5 * median_price OR 5 * unit_price < median_price
