WITH RECURSIVE links AS MATERIALIZED (
    SELECT *, together / sum(together) OVER (PARTITION BY stock_code) AS portion
    FROM ${product_links}
),
products AS MATERIALIZED (
    SELECT stock_code, count(*) AS neighbours, 1 / count(*) OVER () AS even_share
    FROM links
    GROUP BY stock_code
),
scores(step, stock_code, score) AS (
    SELECT 0, stock_code, even_share FROM products
    UNION ALL
    SELECT step + 1, other_code, 0.15 * any_value(even_share) + 0.85 * sum(score * portion)
    FROM scores
    JOIN products USING (stock_code)
    JOIN links USING (stock_code)
    WHERE step < 20
    GROUP BY step, other_code
)
SELECT stock_code, neighbours, score FROM scores JOIN products USING (stock_code) WHERE step = 20
