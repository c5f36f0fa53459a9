WITH days AS (
    SELECT country, invoice_time::DATE AS invoice_day, sum(amount) AS sales_amount
    FROM ${lines}
    WHERE is_sale AND invoice_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    today.*,
    sum(past.sales_amount) FILTER (today.invoice_day - past.invoice_day < 7) / 7 AS average_7d,
    sum(past.sales_amount) FILTER (year(today.invoice_day) = year(past.invoice_day)) AS year_to_date,
    sum(if(today.invoice_day - past.invoice_day = 7, past.sales_amount, 0)) AS week_earlier
FROM days AS today
JOIN days AS past ON past.country = today.country AND past.invoice_day <= today.invoice_day
GROUP BY ALL
