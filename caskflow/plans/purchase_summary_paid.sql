SELECT l.VendorNumber, regexp_replace(l.VendorName, ' +$', '') AS VendorName, regexp_replace(l.Description, ' +$', '') AS Description, l.Brand,
       l.PurchasePrice, p.Price AS ActualPrice, regexp_replace(p.Volume, ' +$', '') AS Volume,
       CAST(sum(l.Quantity) AS BIGINT) AS TotalPurchaseQuantity, CAST(sum(l.Dollars) AS DECIMAL(25,4)) AS TotalPurchaseDollars
FROM purchases l JOIN purchase_prices p ON l.Brand = p.Brand
WHERE l.PurchasePrice > 0
GROUP BY 1, 2, 3, 4, 5, 6, 7
