WITH g AS (
  SELECT l.VendorNumber, regexp_replace(l.VendorName, ' +$', '') AS VendorName, l.Brand, l.PurchasePrice, regexp_replace(p.Volume, ' +$', '') AS Volume,
         p.Price AS ActualPrice, CAST(sum(l.Quantity) AS BIGINT) AS TotalQuantity,
         CAST(sum(l.Dollars) AS DECIMAL(25,4)) AS TotalPurchasePrice
  FROM purchases l JOIN purchase_prices p ON l.Brand = p.Brand
  WHERE l.PurchasePrice > 0 GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT *, CAST(row_number() OVER (ORDER BY TotalPurchasePrice DESC NULLS LAST, VendorNumber, Brand, PurchasePrice,
       VendorName NULLS LAST, Volume NULLS LAST, ActualPrice NULLS LAST) AS INTEGER) AS rank FROM g
