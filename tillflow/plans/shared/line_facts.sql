CASE
    WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d')
        AND invoice_date NOT LIKE '%/0000 %'
    THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
END AS invoice_time,
quantity * unit_price AS amount,
quantity > 0 AND unit_price > 0 AND isfinite(unit_price) AS is_sale,
quantity < 0 AND unit_price > 0 AND isfinite(unit_price) AS is_return
