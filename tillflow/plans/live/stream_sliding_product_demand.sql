WITH windowed AS (
    SELECT
        *,
        time_bucket(INTERVAL 6 HOUR, invoice_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM ${topic_lines}
    WHERE is_sale AND invoice_time IS NOT NULL AND stock_code <> 'nan'
),
totals AS (
    SELECT window_start, stock_code, sum(quantity)::BIGINT AS units, count(*) AS line_count
    FROM windowed
    GROUP BY ALL
)
SELECT
    window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY units DESC, stock_code))::INTEGER
        AS demand_rank,
    stock_code,
    units,
    line_count
FROM totals
QUALIFY demand_rank <= 10
