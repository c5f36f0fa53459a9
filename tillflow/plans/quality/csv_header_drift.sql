WITH located AS (
    SELECT
        *,
        ${declared_headers} AS declared,
        [list_position(header, name) FOR name IN declared IF list_contains(header, name)] AS places
    FROM ${file_headers}
)
SELECT
    file_id,
    len(header)::INTEGER AS header_cells,
    [name FOR name IN declared IF NOT list_contains(header, name)] AS absent_columns,
    list_filter(header, lambda name, place: NOT list_contains(places, place)) AS extra_columns,
    places <> list_sort(places) AS reordered,
    refused
FROM located
