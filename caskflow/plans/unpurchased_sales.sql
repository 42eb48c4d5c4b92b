WITH pairs AS (SELECT DISTINCT l.VendorNumber, l.Brand FROM purchases l JOIN purchase_prices p ON l.VendorNumber = p.VendorNumber AND l.Brand = p.Brand)
SELECT VendorNo, count(*) AS lines, CAST(coalesce(sum(SalesQuantity), 0) AS BIGINT) AS SalesQuantity, CAST(coalesce(sum(SalesDollars), 0) AS DECIMAL(25,4)) AS SalesDollars
FROM retail_sales s WHERE NOT EXISTS (SELECT 1 FROM pairs WHERE pairs.VendorNumber = s.VendorNo AND pairs.Brand = s.Brand) GROUP BY 1
