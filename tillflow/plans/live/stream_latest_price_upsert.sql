SELECT stock_code, unit_price, invoice_time AS sold_at, invoice_no, origin
FROM (
    SELECT *, 'landed' AS origin FROM ${lines}
    UNION ALL BY NAME
    SELECT *, 'topic' AS origin FROM ${topic_lines}
)
WHERE is_sale AND invoice_time IS NOT NULL AND stock_code <> 'nan'
QUALIFY 1 = row_number() OVER (
    PARTITION BY stock_code ORDER BY invoice_time DESC, invoice_no DESC, unit_price DESC, origin
)
