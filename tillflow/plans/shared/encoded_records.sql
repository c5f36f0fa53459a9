(
    -- The rows of a table named records as messages.
    WITH zigzagged AS (
        SELECT
            *,
            list_transform(
                [
                    strlen(invoice_no), strlen(stock_code), strlen(description), quantity,
                    strlen(invoice_date), customer_id, strlen(country)
                ]::HUGEINT[],
                lambda n: if(n < 0, -2 * n - 1, 2 * n)
            ) AS unsigned,
            if(isnan(unit_price), '7FF8000000000000', hex(unit_price::BIT::BLOB)) AS big_endian
        FROM records
    ),
    pieces AS (
        SELECT
            *,
            list_transform(unsigned, lambda n: array_to_string(
                [
                    printf('%02X', ((n >> bits) % 128 + if((n >> bits) > 127, 128, 0))::INTEGER)
                    FOR bits IN range(0, 64, 7) IF bits = 0 OR (n >> bits) > 0
                ],
                ''
            )) AS varint
        FROM zigzagged
    )
    SELECT
        encode(invoice_no) AS msg_key,
        unhex(
            varint[1] || hex(invoice_no)
            || varint[2] || hex(stock_code)
            || if(description IS NULL, '00', '02' || varint[3] || hex(description))
            || varint[4]
            || varint[5] || hex(invoice_date)
            || array_to_string(list_reverse(regexp_extract_all(big_endian, '..')), '')
            || if(customer_id IS NULL, '00', '02' || varint[6])
            || varint[7] || hex(country)
        ) AS msg_value
    FROM pieces
)
