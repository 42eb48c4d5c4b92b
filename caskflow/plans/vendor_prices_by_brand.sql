SELECT Brand, CAST(coalesce(sum(Price), 0) AS DECIMAL(25,4)) AS Price, CAST(coalesce(sum(PurchasePrice), 0) AS DECIMAL(25,4)) AS PurchasePrice
FROM purchase_prices WHERE VendorNumber = 5523 GROUP BY 1
