WITH orders AS (
    SELECT
        customer_id,
        invoice_no,
        min(invoice_time) AS invoice_time,
        count(*) AS line_count,
        list_sort(list((stock_code, quantity, unit_price))) AS content
    FROM ${customer_sales}
    WHERE invoice_no <> 'nan'
    GROUP BY ALL
)
SELECT
    customer_id,
    invoice_no,
    invoice_time,
    lag(invoice_no) OVER alike AS previous_invoice_no,
    date_diff('minute', lag(invoice_time) OVER alike, invoice_time)::INTEGER AS minutes_apart,
    line_count
FROM orders
WINDOW alike AS (PARTITION BY customer_id, content ORDER BY invoice_time, invoice_no)
QUALIFY minutes_apart <= 10
