SELECT
    country,
    count(*) AS row_count,
    count(*) FILTER ('nan' IN (invoice_no, stock_code)) AS unknown_keys,
    count(*) FILTER (trim(coalesce(description, ''), ' ') = '') AS no_description,
    count(*) - count(customer_id) AS no_customer,
    count(*) - count(invoice_time) AS bad_dates,
    count(*) FILTER (NOT isfinite(unit_price) OR unit_price <= 0) AS bad_prices,
    count(*) FILTER (quantity < 0) AS negative_quantities,
    count(*) FILTER (quantity = 0) AS zero_quantities,
    count(*) - count(DISTINCT (${fields})) AS surplus_copies
FROM ${lines}
GROUP BY country
