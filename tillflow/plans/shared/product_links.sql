(
    WITH items AS ${basket_items}
    SELECT one.stock_code, other.stock_code AS other_code, count(*) AS together
    FROM items AS one
    JOIN items AS other ON one.invoice_no = other.invoice_no AND one.stock_code <> other.stock_code
    GROUP BY ALL
    HAVING count(*) >= 3
)
