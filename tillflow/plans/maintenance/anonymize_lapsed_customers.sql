WITH judged AS (
    SELECT
        ${stored_fields},
        customer_id IS NOT NULL AND coalesce(
            max(invoice_time) OVER (PARTITION BY customer_id) < TIMESTAMP '2023-04-01', false
        ) AS erased
    FROM ${lines}
)
SELECT * REPLACE (if(erased, NULL, customer_id) AS customer_id) FROM judged
