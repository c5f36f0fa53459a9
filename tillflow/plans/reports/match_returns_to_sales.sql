WITH traceable AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line_id
    FROM ${lines}
    WHERE customer_id IS NOT NULL AND invoice_time IS NOT NULL AND stock_code <> 'nan'
)
SELECT
    back.invoice_no,
    back.customer_id,
    back.stock_code,
    back.quantity,
    back.invoice_time AS returned_at,
    sale.invoice_no AS sale_invoice_no,
    sale.invoice_time AS sold_at,
    sale.unit_price AS sale_price
FROM traceable AS back
LEFT JOIN traceable AS sale
    ON sale.is_sale
    AND sale.customer_id = back.customer_id
    AND sale.stock_code = back.stock_code
    AND sale.invoice_time <= back.invoice_time
WHERE back.is_return
QUALIFY 1 = row_number() OVER (
    PARTITION BY back.line_id
    ORDER BY sale.invoice_time DESC, sale.invoice_no DESC, sale.unit_price DESC
)
