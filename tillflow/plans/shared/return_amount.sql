coalesce(sum(-amount) FILTER (is_return), 0) AS return_amount
