WITH prices AS (
    SELECT stock_code, invoice_time::DATE AS sold_on, unit_price, count(*) AS sales
    FROM ${product_sales}
    WHERE invoice_time IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT stock_code, sold_on, first(unit_price ORDER BY sales DESC, unit_price) AS unit_price
    FROM prices
    GROUP BY ALL
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY stock_code ORDER BY sold_on)
            - row_number() OVER (PARTITION BY stock_code, unit_price ORDER BY sold_on) AS island
    FROM days
)
SELECT
    stock_code,
    min(sold_on) AS valid_from,
    lead(min(sold_on)) OVER (PARTITION BY stock_code ORDER BY min(sold_on)) AS valid_to,
    unit_price,
    count(*) AS selling_days
FROM islands
GROUP BY stock_code, unit_price, island
