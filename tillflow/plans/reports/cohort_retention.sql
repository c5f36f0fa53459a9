WITH sales AS (
    SELECT
        *,
        date_trunc('month', min(invoice_time) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM ${customer_sales}
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, invoice_time::DATE)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS active_customers,
    cohort_size,
    count(DISTINCT customer_id) / cohort_size AS retention,
    sum(amount) AS sales_amount
FROM sales
JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
