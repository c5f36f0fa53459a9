WITH counts AS (SELECT stock_code, count(*) AS baskets FROM ${basket_items} GROUP BY ALL)
SELECT
    link.stock_code,
    (row_number() OVER (PARTITION BY link.stock_code ORDER BY together DESC, other_code))::INTEGER
        AS pair_rank,
    other_code,
    together,
    together / one.baskets AS confidence,
    together / one.baskets * (SELECT count(DISTINCT invoice_no) FROM ${basket_items}) / other.baskets
        AS lift
FROM ${product_links} AS link
JOIN counts AS one ON one.stock_code = link.stock_code
JOIN counts AS other ON other.stock_code = other_code
QUALIFY pair_rank <= 5
