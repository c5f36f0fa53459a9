WITH undated AS (
    SELECT
        *,
        trim(invoice_date, ' ') AS text,
        '([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?' AS clock,
        date_trunc('minute', CASE
            WHEN regexp_full_match(text, '\d\d?/\d\d?/\d\d(\d\d)? ' || clock) THEN try_strptime(
                regexp_replace(text, '/(\d\d) ', '/20\1 '), ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']
            )
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]' || clock) THEN try_strptime(
                replace(text, 'T', ' '), ['%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']
            )
        END) AS reading,
        CASE WHEN year(reading) > 0 THEN reading END AS respelled
    FROM ${lines}
    WHERE invoice_time IS NULL
),
invoices AS (
    SELECT invoice_no, min(invoice_time) AS earliest
    FROM ${lines}
    WHERE invoice_no <> 'nan'
    GROUP BY invoice_no
)
SELECT
    ${fields},
    coalesce(respelled, earliest) AS invoice_time,
    CASE
        WHEN respelled IS NOT NULL THEN 'respelled'
        WHEN earliest IS NOT NULL THEN 'same_invoice'
        ELSE 'none'
    END AS method
FROM undated
LEFT JOIN invoices USING (invoice_no)
