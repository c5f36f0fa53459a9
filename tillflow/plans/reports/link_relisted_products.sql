WITH RECURSIVE labels AS (
    SELECT stock_code, ${cleaned_description} AS label, count(*) AS sales
    FROM ${product_sales}
    GROUP BY ALL
),
known_as AS (
    SELECT stock_code, label FROM labels
    QUALIFY sales >= 2 AND 10 * sales >= sum(sales) OVER (PARTITION BY stock_code)
),
reachable(stock_code, relative_code) AS (
    SELECT stock_code, stock_code FROM labels
    UNION
    SELECT reachable.stock_code, other.stock_code
    FROM reachable
    JOIN known_as AS one ON one.stock_code = relative_code
    JOIN known_as AS other ON other.label = one.label
)
SELECT stock_code, min(relative_code) AS family_code, count(*) AS family_size
FROM reachable
GROUP BY stock_code
