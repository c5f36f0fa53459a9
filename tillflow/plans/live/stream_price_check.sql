WITH usual AS (
    SELECT stock_code, first(unit_price ORDER BY sales DESC, unit_price) AS usual_price
    FROM (SELECT stock_code, unit_price, count(*) AS sales FROM ${product_sales} GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    partition_id, msg_offset, invoice_no, stock_code, unit_price, usual_price,
    CASE
        WHEN usual_price IS NULL THEN 'unknown_product'
        WHEN unit_price > 2 * usual_price THEN 'high'
        WHEN unit_price < usual_price / 2 THEN 'low'
    END AS alert
FROM ${topic_lines}
LEFT JOIN usual USING (stock_code)
WHERE is_sale AND stock_code <> 'nan' AND alert IS NOT NULL
