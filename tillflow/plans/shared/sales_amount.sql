coalesce(sum(amount) FILTER (is_sale), 0) AS sales_amount
