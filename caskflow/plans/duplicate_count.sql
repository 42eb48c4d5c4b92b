SELECT 'purchases' AS "table", (SELECT count(*) FROM purchases) AS rows, (SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS repeats UNION ALL SELECT 'purchase_prices' AS "table", (SELECT count(*) FROM purchase_prices) AS rows, (SELECT count(*) FROM purchase_prices) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_prices)) AS repeats UNION ALL SELECT 'retail_sales' AS "table", (SELECT count(*) FROM retail_sales) AS rows, (SELECT count(*) FROM retail_sales) - (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_sales)) AS repeats UNION ALL SELECT 'vendor_invoice' AS "table", (SELECT count(*) FROM vendor_invoice) AS rows, (SELECT count(*) FROM vendor_invoice) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vendor_invoice)) AS repeats
