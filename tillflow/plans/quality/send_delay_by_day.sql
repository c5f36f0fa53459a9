WITH delays AS (
    SELECT sent_at::DATE AS sent_day, date_sub('minute', invoice_time, sent_at) AS minutes
    FROM ${topic_lines}
    WHERE invoice_time IS NOT NULL
)
SELECT
    sent_day,
    count(*) AS line_count,
    count(*) FILTER (minutes < 0) AS sent_early,
    count(*) FILTER (minutes > 10) AS over_10_minutes,
    count(*) FILTER (minutes > 60) AS over_1_hour,
    count(*) FILTER (minutes > 1440) AS over_1_day,
    count(*) FILTER (minutes > 10080) AS over_1_week,
    max(minutes) AS longest_minutes
FROM delays
GROUP BY sent_day
