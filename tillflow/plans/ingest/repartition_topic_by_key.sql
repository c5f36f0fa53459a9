-- CRC-32 bit by bit; 3988292384 is the reversed IEEE polynomial.
WITH checksums AS (
    SELECT
        *,
        xor(4294967295, list_reduce(
            [('0x' || byte)::BIGINT FOR byte IN regexp_extract_all(hex(msg_key), '..')],
            lambda crc, byte: list_reduce(
                list_prepend(xor(crc, byte), range(8)),
                lambda state, step: xor(state >> 1, (state & 1) * 3988292384)
            ),
            4294967295
        )) AS checksum
    FROM topic_messages
),
placed AS (
    SELECT *, ((coalesce(checksum, msg_offset) % 24 + 24) % 24)::INTEGER AS new_partition
    FROM checksums
)
SELECT
    partition_id,
    msg_offset,
    new_partition,
    row_number() OVER (PARTITION BY new_partition ORDER BY partition_id, msg_offset) - 1 AS new_offset,
    msg_key,
    msg_value
FROM placed
