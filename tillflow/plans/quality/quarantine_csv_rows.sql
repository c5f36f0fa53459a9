WITH checks AS (
    SELECT
        row_id,
        unnest(['quantity', 'unit_price', 'customer_id', 'invoice_date']) AS column_name,
        unnest([raw.quantity, raw.unit_price, raw.customer_id, raw.invoice_date]) AS raw_value,
        unnest([
            quantity_fault,
            price_fault,
            customer_fault,
            CASE
                WHEN typed.invoice_date = 'nan' THEN 'missing'
                WHEN invoice_time IS NULL THEN 'bad_date'
            END
        ]) AS reason
    FROM csv_rows AS raw
    JOIN ${export_rows} AS typed USING (row_id)
)
SELECT * FROM checks WHERE reason IS NOT NULL
