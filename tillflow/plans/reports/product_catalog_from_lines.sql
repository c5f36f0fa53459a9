WITH cleaned AS (SELECT *, ${cleaned_description} AS label FROM ${product_sales}),
counted AS (
    SELECT
        *,
        count(label) OVER (PARTITION BY stock_code, label) AS label_sales,
        count(*) OVER (PARTITION BY stock_code, unit_price) AS price_sales
    FROM cleaned
)
SELECT
    stock_code,
    first(label ORDER BY label_sales DESC, label) AS description,
    count(DISTINCT label) AS description_variants,
    first(unit_price ORDER BY price_sales DESC, unit_price) AS usual_price,
    count(*) AS sale_count,
    min(invoice_time) AS first_sold_at,
    max(invoice_time) AS last_sold_at
FROM counted
GROUP BY stock_code
