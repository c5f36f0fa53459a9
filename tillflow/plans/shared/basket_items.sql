(SELECT DISTINCT invoice_no, stock_code FROM ${product_sales} WHERE invoice_no <> 'nan')
