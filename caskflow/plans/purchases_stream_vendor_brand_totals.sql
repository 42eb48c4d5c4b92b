SELECT VendorNumber, Brand, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS TotalPurchaseQuantity,
       CAST(sum(Dollars) AS DECIMAL(25,4)) AS TotalPurchaseDollars, min(ReceivingDate) AS first_received, max(ReceivingDate) AS last_received
FROM purchases GROUP BY 1, 2
