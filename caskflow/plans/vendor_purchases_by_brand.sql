SELECT Brand, CAST(coalesce(sum(PurchasePrice), 0) AS DECIMAL(25,4)) AS PurchasePrice, CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS Quantity,
       CAST(coalesce(sum(Dollars), 0) AS DECIMAL(25,4)) AS Dollars FROM purchases WHERE VendorNumber = 5523 GROUP BY 1
