WITH traceable AS MATERIALIZED (
    SELECT * FROM ${topic_lines}
    WHERE customer_id IS NOT NULL AND invoice_time IS NOT NULL AND stock_code <> 'nan'
),
checked AS (
    SELECT
        back.partition_id,
        back.msg_offset,
        back.customer_id,
        back.stock_code,
        back.invoice_time AS returned_at,
        -back.quantity::BIGINT AS units_returned,
        count(sale.quantity) AS matching_sales,
        coalesce(sum(sale.quantity), 0)::BIGINT AS units_bought
    FROM traceable AS back
    LEFT JOIN traceable AS sale
        ON sale.is_sale
        AND sale.customer_id = back.customer_id
        AND sale.stock_code = back.stock_code
        AND sale.invoice_time BETWEEN back.invoice_time - INTERVAL 14 DAY AND back.invoice_time
    WHERE back.is_return
    GROUP BY ALL
)
SELECT *, units_bought >= units_returned AS covered FROM checked
