-- Each measure is freed of the ones before it; the distance is then a sum of squared z-scores.
WITH invoices AS (
    SELECT
        invoice_no,
        count(*) AS line_count,
        sum(quantity)::BIGINT AS units,
        sum(amount) AS sales_amount
    FROM ${lines}
    WHERE is_sale AND invoice_no <> 'nan'
    GROUP BY invoice_no
),
centred AS (
    SELECT
        *,
        ln(line_count) - avg(ln(line_count)) OVER () AS x,
        ln(units) - avg(ln(units)) OVER () AS y,
        ln(sales_amount) - avg(ln(sales_amount)) OVER () AS z
    FROM invoices
),
without_x AS (
    SELECT * REPLACE (y - x * regr_slope(y, x) OVER () AS y, z - x * regr_slope(z, x) OVER () AS z)
    FROM centred
),
without_y AS (SELECT * REPLACE (z - y * regr_slope(z, y) OVER () AS z) FROM without_x),
scored AS (
    SELECT
        * EXCLUDE (x, y, z),
        x * x / var_pop(x) OVER () + y * y / var_pop(y) OVER () + z * z / var_pop(z) OVER () AS score
    FROM without_y
)
SELECT *, score > 16.27 AS unusual FROM scored
