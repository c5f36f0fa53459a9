WITH customers AS (
    SELECT
        customer_id,
        (DATE '2024-04-01' - max(invoice_time)::DATE)::INTEGER AS recency_days,
        count(DISTINCT nullif(invoice_no, 'nan')) AS invoices,
        sum(round(amount * 100)::BIGINT)::BIGINT AS spend_cents
    FROM ${customer_sales}
    WHERE invoice_time < TIMESTAMP '2024-04-01'
    GROUP BY customer_id
),
counted AS (SELECT *, count(*) OVER () AS everyone FROM customers)
SELECT
    * EXCLUDE (everyone),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // everyone)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // everyone)::INTEGER AS spend_score
FROM counted
