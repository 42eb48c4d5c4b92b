SELECT 'purchases' AS "table", count(*) AS rows FROM purchases UNION ALL SELECT 'purchase_prices' AS "table", count(*) AS rows FROM purchase_prices UNION ALL SELECT 'retail_sales' AS "table", count(*) AS rows FROM retail_sales UNION ALL SELECT 'vendor_invoice' AS "table", count(*) AS rows FROM vendor_invoice
