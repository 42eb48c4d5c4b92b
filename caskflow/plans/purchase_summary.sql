WITH pg AS (
  SELECT l.VendorNumber, regexp_replace(l.VendorName, ' +$', '') AS VendorName, regexp_replace(l.Description, ' +$', '') AS Description, l.Brand,
         p.Price AS ActualPrice, p.PurchasePrice, regexp_replace(p.Volume, ' +$', '') AS Volume,
         CAST(sum(l.Quantity) AS BIGINT) AS TotalPurchaseQuantity,
         CAST(sum(l.Dollars) AS DECIMAL(25,4)) AS TotalPurchaseDollars
  FROM purchases l JOIN purchase_prices p ON l.VendorNumber = p.VendorNumber AND l.Brand = p.Brand
  GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT VendorNumber, VendorName, Description, Brand, ActualPrice, PurchasePrice, Volume, TotalPurchaseQuantity, TotalPurchaseDollars FROM pg
