(
    -- Every message with its decoded fields. Each step takes one field off the payload's hex text.
    WITH RECURSIVE layout(field, kind, optional) AS (
        VALUES
            (1, 'string', false), (2, 'string', false), (3, 'string', true), (4, 'int', false),
            (5, 'string', false), (6, 'double', false), (7, 'long', true), (8, 'string', false),
            (9, 'string', true)
    ),
    steps(partition_id, msg_offset, found, rest) AS (
        SELECT partition_id, msg_offset, []::VARCHAR[], hex(msg_value) FROM topic_messages
        UNION ALL
        SELECT
            partition_id,
            msg_offset,
            list_append(found, if(is_null, NULL, cell)),
            if(is_null, body, substr(body, width + 1))
        FROM (
            SELECT
                *,
                CASE kind
                    WHEN 'double' THEN 16
                    WHEN 'string' THEN len(digits) + 2 * size
                    ELSE len(digits)
                END AS width,
                CASE kind
                    WHEN 'double' THEN unhex(lpad(big_endian, 16, '0'))::BIT::DOUBLE::VARCHAR
                    WHEN 'string' THEN try(decode(unhex(substr(body, len(digits) + 1, 2 * size))))
                    WHEN 'int' THEN try_cast(signed AS INTEGER)::VARCHAR
                    ELSE try_cast(signed AS BIGINT)::VARCHAR
                END AS cell
            FROM (
                SELECT
                    *,
                    if(unsigned % 2 = 0, unsigned // 2, -(unsigned + 1) // 2) AS signed,
                    CASE WHEN signed BETWEEN 0 AND len(body) THEN signed::BIGINT END AS size
                FROM (
                    SELECT
                        *,
                        optional AND rest LIKE '00%' AS is_null,
                        if(optional, substr(rest, 3), rest) AS body,
                        regexp_extract(body, '^([89A-F].){0,9}[0-7].') AS digits,
                        list_sum(list_transform(
                            regexp_extract_all(digits, '..'),
                            lambda byte, n: (('0x' || byte)::INTEGER % 128)::HUGEINT << (7 * (n - 1))
                        )) AS unsigned,
                        array_to_string(
                            list_reverse(regexp_extract_all(body[:16], '..')), ''
                        ) AS big_endian
                    FROM steps
                    JOIN layout ON field = len(found) + 1
                    WHERE NOT optional OR rest[:2] IN ('00', '02')
                )
            )
        )
        WHERE is_null OR (cell IS NOT NULL AND width <= len(body))
    ),
    decoded AS (
        SELECT
            message.*,
            CASE
                WHEN msg_value IS NULL THEN 'tombstone'
                WHEN found IS NULL THEN 'malformed'
                ELSE 'ok'
            END AS status,
            found[1] AS invoice_no,
            found[2] AS stock_code,
            found[3] AS description,
            found[4]::INTEGER AS quantity,
            found[5] AS invoice_date,
            found[6]::DOUBLE AS unit_price,
            found[7]::BIGINT AS customer_id,
            found[8] AS country,
            found[9] AS channel,
            (len(found) - 7)::INTEGER AS schema_version
        FROM topic_messages AS message
        LEFT JOIN (
            SELECT partition_id, msg_offset, arg_max(found, len(found)) AS found
            FROM steps
            WHERE len(found) >= 8
            GROUP BY ALL
        ) USING (partition_id, msg_offset)
    )
    SELECT *, ${line_facts} FROM decoded
)
