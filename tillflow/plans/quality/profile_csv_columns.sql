WITH counts AS (
    SELECT
        column_name,
        CASE WHEN cell NOT IN ${missing_words} THEN cell END AS value,
        count(*) AS cells
    FROM csv_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (${fields}))
    GROUP BY ALL
)
SELECT
    column_name,
    coalesce(sum(cells), 0)::BIGINT AS row_count,
    coalesce(sum(cells) FILTER (value IS NULL), 0)::BIGINT AS missing_count,
    count(value) AS distinct_count,
    coalesce(
        sum(cells) FILTER (regexp_full_match(value, ${number_pattern})), 0
    )::BIGINT AS number_count,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY cells DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(cells) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT unnest(string_split('${fields}', ', ')) AS column_name)
LEFT JOIN counts USING (column_name)
GROUP BY column_name
