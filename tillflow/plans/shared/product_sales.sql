(SELECT * FROM ${lines} WHERE is_sale AND stock_code <> 'nan')
