WITH totals AS (
    SELECT
        country,
        date_trunc('month', invoice_time)::DATE AS invoice_month,
        stock_code,
        sum(quantity)::BIGINT AS units,
        sum(amount) AS sales_amount
    FROM ${product_sales}
    WHERE invoice_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    country,
    invoice_month,
    (row_number() OVER (PARTITION BY country, invoice_month ORDER BY units DESC, stock_code))::INTEGER
        AS sales_rank,
    stock_code,
    units,
    sales_amount
FROM totals
QUALIFY sales_rank <= 10
