WITH revenue AS (
    SELECT stock_code, sum(round(amount * 100)::BIGINT) AS cents
    FROM ${product_sales}
    GROUP BY stock_code
    HAVING cents > 0
),
ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS revenue_rank,
        sum(cents) OVER best_first AS so_far,
        sum(cents) OVER () AS total
    FROM revenue
    WINDOW best_first AS (ORDER BY cents DESC, stock_code)
)
SELECT
    stock_code,
    cents::BIGINT AS revenue_cents,
    revenue_rank,
    so_far / total AS cumulative_share,
    CASE
        WHEN 100 * (so_far - cents) < 80 * total THEN 'A'
        WHEN 100 * (so_far - cents) < 95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
