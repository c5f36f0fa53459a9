SELECT
    stock_code,
    sum(if(is_sale, quantity, 0))::BIGINT AS units_sold,
    -sum(if(is_return, quantity, 0))::BIGINT AS units_returned,
    units_returned / nullif(units_sold, 0) AS return_rate,
    count(DISTINCT customer_id) FILTER (is_sale) AS buyers,
    count(DISTINCT customer_id) FILTER (is_return) AS returners
FROM ${lines}
WHERE (is_sale OR is_return) AND stock_code <> 'nan'
GROUP BY stock_code
