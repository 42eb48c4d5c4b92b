SELECT VendorNumber, CAST(sum(Freight) AS DECIMAL(25,4)) AS Freight FROM vendor_invoice GROUP BY 1
