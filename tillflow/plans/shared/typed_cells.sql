(
    -- The rows of a table named cells as typed records, with their faults.
    WITH given AS (
        SELECT
            * EXCLUDE (${fields}),
            list_transform(
                [${fields}], lambda cell: CASE WHEN cell NOT IN ${missing_words} THEN cell END
            ) AS present
        FROM cells
    ),
    numbers AS (
        SELECT
            *,
            list_transform(present, lambda cell: regexp_full_match(cell, ${number_pattern})) AS valid,
            try_cast(trunc(try_cast(present[4] AS DECIMAL(38, 15))) AS INTEGER) AS quantity,
            try_cast(trunc(try_cast(present[7] AS DECIMAL(38, 15))) AS BIGINT) AS customer_id
        FROM given
    ),
    typed AS (
        SELECT
            * EXCLUDE (present, valid),
            coalesce(present[1], 'nan') AS invoice_no,
            coalesce(present[2], 'nan') AS stock_code,
            present[3] AS description,
            coalesce(present[5], 'nan') AS invoice_date,
            coalesce(try_cast(present[6] AS DOUBLE), 'NaN'::DOUBLE) AS unit_price,
            coalesce(present[8], 'nan') AS country,
            CASE
                WHEN present[4] IS NULL THEN 'missing'
                WHEN NOT valid[4] THEN 'not_number'
                WHEN quantity IS NULL THEN 'out_of_range'
            END AS quantity_fault,
            CASE WHEN NOT valid[6] THEN 'not_number' END AS price_fault,
            CASE
                WHEN NOT valid[7] THEN 'not_number'
                WHEN valid[7] AND customer_id IS NULL THEN 'out_of_range'
            END AS customer_fault
        FROM numbers
    )
    SELECT
        *,
        coalesce(quantity_fault, price_fault, customer_fault) IS NULL AS accepted,
        ${line_facts}
    FROM typed
)
