(SELECT * FROM ${lines} WHERE is_sale AND customer_id IS NOT NULL AND invoice_time IS NOT NULL)
