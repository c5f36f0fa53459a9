SELECT
    country,
    count(*) AS sent_rows,
    count(*) AS landed_rows,
    sum(quantity)::BIGINT AS landed_quantity,
    count(DISTINCT invoice_no) AS landed_invoices,
    count(*) - count(customer_id) AS guest_rows
FROM ${file_rows}
WHERE accepted
GROUP BY country
