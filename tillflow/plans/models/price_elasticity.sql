SELECT
    stock_code,
    count(*) AS sale_count,
    regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
    regr_intercept(ln(quantity), ln(unit_price)) AS intercept
FROM ${product_sales}
GROUP BY stock_code
HAVING count(*) >= 30 AND count(DISTINCT quantity) > 1 AND max(unit_price) > 1.01 * min(unit_price)
