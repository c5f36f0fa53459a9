WITH RECURSIVE items AS MATERIALIZED ${basket_items},
overall AS MATERIALIZED (SELECT count(DISTINCT invoice_no) AS baskets FROM items),
occurrences(stock_codes, invoice_no, baskets) AS (
    SELECT [stock_code], invoice_no, count(*) OVER (PARTITION BY stock_code) FROM items
    UNION ALL
    SELECT
        list_append(stock_codes, stock_code),
        invoice_no,
        count(*) OVER (PARTITION BY stock_codes, stock_code)
    FROM occurrences
    JOIN items USING (invoice_no)
    WHERE stock_code > stock_codes[-1]
        AND baskets >= 5
        AND 500 * baskets >= (SELECT baskets FROM overall)
)
SELECT DISTINCT
    stock_codes,
    len(stock_codes)::INTEGER AS set_size,
    baskets,
    baskets / (SELECT baskets FROM overall) AS support
FROM occurrences
WHERE len(stock_codes) > 1 AND baskets >= 5 AND 500 * baskets >= (SELECT baskets FROM overall)
